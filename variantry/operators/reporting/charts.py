"""Render an experiment's four bar charts as one SVG image using column expressions.

The charts are stacked vertically, each with its own scale. Bars extend horizontally from a zero line to support
negative values and any number of variants. Each bar is labelled with its name and amount, so one colour is enough.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantry.functions.text import fill, lookup_label
from variantry.operators.reporting.figures import CHARTS

# Sizes in pixels.
PLOT_WIDTH = 400
_ROW_HEIGHT = 26
_BAR_HEIGHT = 16
_CORNER_RADIUS = 4
_MARGIN = 16
_GAP = 8
_CHARACTER_WIDTH = 9

_SVG_TEMPLATE = """\
<svg xmlns="http://www.w3.org/2000/svg" width="%s" height="%s" font-family="sans-serif" font-size="13">
<style>
svg { background: #ffffff } text { fill: #222222; dominant-baseline: central } path { fill: #1f77b4 }
line { stroke: #cccccc }
@media (prefers-color-scheme: dark) {
  svg { background: #1a1a1a } text { fill: #eeeeee } path { fill: #4292c6 } line { stroke: #555555 }
}
</style>
%s
</svg>
"""


def draw_charts(bars: DataFrame) -> DataFrame:
    """Render one ``svg`` per experiment from the output of :func:`figures.build_chart_bars`."""
    rendered_bars = _with_layout(bars).withColumn("marks", _render_bar_elements())
    images = rendered_bars.groupBy("experiment_id").agg(
        F.max(F.col("left") + F.length("bar_label") * _CHARACTER_WIDTH).alias(
            "text_width"
        ),
        F.max("y").alias("last_y"),
        F.sort_array(F.collect_list(F.struct("y", "marks"))).alias("rows"),
    )
    width = F.col("text_width") + (PLOT_WIDTH + _GAP + _MARGIN)
    height = F.col("last_y") + _ROW_HEIGHT
    return images.select(
        "experiment_id",
        fill(_SVG_TEMPLATE, width, height, F.array_join("rows.marks", "\n")).alias(
            "svg"
        ),
    )


def _with_layout(bars: DataFrame) -> DataFrame:
    """Add each bar's midpoint ``y`` and the x-coordinates of the plot's ``left`` edge, ``zero`` line and bar ``tip``."""
    image_window = Window.partitionBy("experiment_id")
    chart_window = Window.partitionBy("experiment_id", "chart")
    with_bounds = bars.withColumns(
        {
            "n_bars": F.max("bar_no").over(image_window),
            "left": F.max(F.length("user_group")).over(image_window) * _CHARACTER_WIDTH
            + (_MARGIN + _GAP),
            "low": F.least(F.min("amount").over(chart_window), F.lit(0)),
            "high": F.greatest(F.max("amount").over(chart_window), F.lit(0)),
        }
    )

    def scale_x(amount: str) -> Column:
        return F.expr(
            f"left + nvl(try_cast(round(try_divide({amount} - low, high - low) * {PLOT_WIDTH}) AS INT), 0)"
        )

    # Each chart uses a title row, one row per bar and a spacer row.
    chart_index = (
        F.array_position(F.lit([metric for metric, _, _ in CHARTS]), F.col("chart")) - 1
    )
    row_no = chart_index * (F.col("n_bars") + 2) + F.col("bar_no") + 1
    return with_bounds.withColumns(
        {"y": row_no * _ROW_HEIGHT, "zero": scale_x("0"), "tip": scale_x("amount")}
    )


def _render_bar_elements() -> Column:
    """Render a bar with its name, zero line and amount label. The first bar also gets the chart title."""
    y, name = F.col("y"), _escape_xml("user_group")
    caption = lookup_label(
        "chart", {metric: f"{measure} by variant" for metric, measure, _ in CHARTS}
    )
    title = fill(
        f'<text x="{_MARGIN}" y="%s" font-weight="bold">%s</text>',
        y - _ROW_HEIGHT,
        caption,
    )
    return F.concat_ws(
        "\n",
        F.when(F.col("bar_no") == 1, title),
        fill("<g><title>%s: %s</title>", name, "bar_label"),
        fill(
            '<text x="%s" y="%s" text-anchor="end">%s</text>',
            F.col("left") - _GAP,
            y,
            name,
        ),
        fill(
            '<line x1="%1$s" x2="%1$s" y1="%2$s" y2="%3$s"/>',
            "zero",
            y - _ROW_HEIGHT // 2,
            y + _ROW_HEIGHT // 2,
        ),
        _render_bar(),
        fill(
            '<text x="%s" y="%s">%s</text></g>',
            F.greatest("zero", "tip") + _GAP,
            y,
            "bar_label",
        ),
    )


def _render_bar() -> Column:
    """Render a bar as an SVG path with square corners at the zero line and rounded corners at the tip."""
    top = F.col("y") - _BAR_HEIGHT // 2
    bottom = F.col("y") + _BAR_HEIGHT // 2
    corner_start_x = F.expr(
        f"tip - greatest(least(tip - zero, {_CORNER_RADIUS}), -{_CORNER_RADIUS})"
    )
    return fill(
        '<path d="M%1$s %4$s H%2$s Q%3$s %4$s %3$s %5$s V%6$s Q%3$s %7$s %2$s %7$s H%1$s Z"/>',
        "zero",
        corner_start_x,
        "tip",
        top,
        top + _CORNER_RADIUS,
        bottom - _CORNER_RADIUS,
        bottom,
    )


def _escape_xml(column: str) -> Column:
    """Escape ``column`` for use as XML element content, replacing control characters with spaces."""
    escaped = F.regexp_replace(column, r"[\p{Cntrl}\ufffe\uffff]", " ")
    for character, entity in {"&": "&amp;", "<": "&lt;", ">": "&gt;"}.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped
