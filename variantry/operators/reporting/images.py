"""Render bar charts as PNG images using NumPy, so executors need no plotting library or fonts."""

import struct
import textwrap
import unicodedata
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from variantry.scaling.batches import iter_slices

# Background, text, bar and zero line colours. Charts have a single series, so one bar colour is enough.
_PALETTE = bytes.fromhex("ffffff 222222 1f77b4 bbbbbb")
_INK, _BAR, _RULE = 1, 2, 3

# Sizes in pixels.
PLOT_HEIGHT = 200
_BAR_WIDTH = 40
_MARGIN = 16
_FONT_SCALE = 2
_CHARACTER_WIDTH = 6 * _FONT_SCALE
_LINE_HEIGHT = 12 * _FONT_SCALE

# Long variant names are wrapped, then truncated; the table below the image shows them in full.
_NAME_CHARACTERS, _NAME_LINES = 16, 4

# A 5x7 bitmap font for printable ASCII: one byte per column, with the least significant bit at the top.
_FONT = bytes.fromhex("""
    0000000000 00005f0000 0007000700 147f147f14 242a7f2a12 2313086462 3649552250 0005030000
    001c224100 0041221c00 14083e0814 08083e0808 0050300000 0808080808 0060600000 2010080402
    3e5149453e 00427f4000 4261514946 2141454b31 1814127f10 2745454539 3c4a494930 0171090503
    3649494936 064949291e 0036360000 0056360000 0814224100 1414141414 0041221408 0201510906
    324979413e 7e1111117e 7f49494936 3e41414122 7f4141221c 7f49494941 7f09090901 3e4149497a
    7f0808087f 00417f4100 2040413f01 7f08142241 7f40404040 7f020c027f 7f0408107f 3e4141413e
    7f09090906 3e4151215e 7f09192946 4649494931 01017f0101 3f4040403f 1f2040201f 3f4038403f
    6314081463 0708700807 6151494543 007f414100 0204081020 0041417f00 0402010204 4040404040
    0001020400 2054545478 7f48444438 3844444420 384444487f 3854545418 087e090102 0c5252523e
    7f08040478 00447d4000 2040443d00 7f10284400 00417f4000 7c04180478 7c08040478 3844444438
    7c14141408 081414187c 7c08040408 4854545420 043f444020 3c4040207c 1c2040201c 3c4030403c
    4428102844 0c5050503c 4464544c44 0008364100 00007f0000 0041360800 0804081008
""")
# Diacritics occupy the two rows above a letter, except the cedilla, which occupies the two below.
_DIACRITICS = {
    "\N{COMBINING ACUTE ACCENT}": (0, 0, 2, 1, 0),
    "\N{COMBINING GRAVE ACCENT}": (0, 1, 2, 0, 0),
    "\N{COMBINING CIRCUMFLEX ACCENT}": (0, 2, 1, 2, 0),
    "\N{COMBINING TILDE}": (2, 1, 1, 2, 1),
    "\N{COMBINING DIAERESIS}": (0, 2, 0, 2, 0),
    "\N{COMBINING CEDILLA}": (0, 1024, 1536, 0, 0),
}
_glyph_cache: dict[str, np.ndarray] = {}

# Multiplying four one-byte pixels, viewed as a uint32, by this packs their 2-bit values into the high byte.
_PIXEL_PACK_MULTIPLIER = np.uint32(1 << 30 | 1 << 20 | 1 << 10 | 1)


def bar_chart_spec(
    title: Column, names: Column, amounts: Column, labels: Column
) -> Column:
    """Pack the arguments of :func:`draw_bar_chart` into a struct for deferred rendering."""
    return F.struct(
        title.alias("title"),
        names.alias("names"),
        amounts.alias("amounts"),
        labels.alias("labels"),
    )


def bar_chart_image(
    title: Column, names: Column, amounts: Column, labels: Column
) -> Column:
    """Apply :func:`draw_bar_chart` to each row, emitting the images in small batches."""

    @F.arrow_udf("binary")
    def render_charts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for charts in iter_slices(batches):
            yield pa.array(
                [draw_bar_chart(*chart.values()) for chart in charts.to_pylist()],
                pa.binary(),
            )

    return render_charts(bar_chart_spec(title, names, amounts, labels))


def draw_bar_chart(
    title: str, names: Sequence[str], amounts: Sequence[float], labels: Sequence[str]
) -> bytes:
    """Render a PNG with one labelled bar per name. Negative amounts extend below the zero line."""
    captions = [
        textwrap.wrap(name, _NAME_CHARACTERS, max_lines=_NAME_LINES, placeholder="...")
        for name in names
    ]
    max_line_length = max(len(line) for lines in (labels, *captions) for line in lines)
    slot_width = max(max_line_length * _CHARACTER_WIDTH, _BAR_WIDTH) + _MARGIN
    width = max(slot_width * len(names), len(title) * _CHARACTER_WIDTH) + 2 * _MARGIN
    axis_min = min(0, *amounts)
    axis_max = max(0, *amounts)
    scale = PLOT_HEIGHT / (axis_max - axis_min or 1)
    top = _MARGIN + 3 * _LINE_HEIGHT
    zero_y = top + PLOT_HEIGHT + round(axis_min * scale)
    bottom = top + PLOT_HEIGHT + _LINE_HEIGHT * (axis_min < 0) + _MARGIN // 2

    canvas = np.zeros(
        (bottom + _LINE_HEIGHT * max(map(len, captions)) + _MARGIN, width + -width % 4),
        np.uint8,
    )
    _draw_text(canvas, title, width // 2, _MARGIN)
    canvas[zero_y, _MARGIN:-_MARGIN] = _RULE
    for index, (lines, amount, label) in enumerate(zip(captions, amounts, labels)):
        centre_x = _MARGIN + (width - 2 * _MARGIN) * (2 * index + 1) // (2 * len(names))
        height = round(abs(amount) * scale)
        bar_top = zero_y + 1 if amount < 0 else zero_y - height
        canvas[
            bar_top : bar_top + height,
            centre_x - _BAR_WIDTH // 2 : centre_x + _BAR_WIDTH // 2,
        ] = _BAR
        _draw_text(
            canvas,
            label,
            centre_x,
            bar_top + height if amount < 0 else bar_top - _LINE_HEIGHT,
        )
        for line_no, line in enumerate(lines):
            _draw_text(canvas, line, centre_x, bottom + line_no * _LINE_HEIGHT)
    return _encode_png(canvas, title)


def _draw_text(canvas: np.ndarray, text: str, centre_x: int, top: int) -> None:
    """Draw a line of text centred on ``centre_x``."""
    left = centre_x - len(text) * _CHARACTER_WIDTH // 2
    for character in text:
        if character not in _glyph_cache:
            _glyph_cache[character] = _render_glyph(character)
        canvas[top : top + _LINE_HEIGHT, left : left + _CHARACTER_WIDTH] = _glyph_cache[
            character
        ]
        left += _CHARACTER_WIDTH


def _render_glyph(character: str) -> np.ndarray:
    """Return a character's bitmap, falling back to a question mark if its base character is not printable ASCII."""
    base_char, *marks = unicodedata.normalize("NFD", character)
    offset = 5 * (ord(base_char if " " <= base_char <= "~" else "?") - ord(" "))
    diacritic = _DIACRITICS.get("".join(marks), bytes(5))
    columns = [
        column << 2 | mark_bits
        for column, mark_bits in zip(_FONT[offset : offset + 5], diacritic)
    ] + [0]
    bitmap = np.array(columns) >> np.arange(_LINE_HEIGHT // _FONT_SCALE)[:, None] & 1
    return np.uint8(
        bitmap.repeat(_FONT_SCALE, axis=0).repeat(_FONT_SCALE, axis=1) * _INK
    )


def _encode_png(canvas: np.ndarray, title: str) -> bytes:
    """Encode the canvas as an indexed PNG. Pixels take two bits each, so the width must be a multiple of four."""
    height, width = canvas.shape
    scanlines = np.zeros((height, 1 + width // 4), np.uint8)
    scanlines[:, 1:] = canvas.view("<u4") * _PIXEL_PACK_MULTIPLIER >> 24
    chunks = {
        b"IHDR": struct.pack(">IIBBBBB", width, height, 2, 3, 0, 0, 0),
        b"PLTE": _PALETTE,
        b"iTXt": b"Title" + bytes(5) + title.encode(),
        b"IDAT": zlib.compress(scanlines.tobytes(), 3),
        b"IEND": b"",
    }
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
        for chunk_type, data in chunks.items()
    )
