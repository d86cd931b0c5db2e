"""Small input tables covering edge cases. All files, log rows and chat turns are synthetic test data."""

import csv
import io
import itertools
import json
import random
from datetime import UTC, date, datetime, timedelta

from variantry.functions.cells import CELLS
from variantry.sources.experiment_log import LOG_COLUMNS

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
HEADER = [
    "Data",
    "Grupos de usuários",
    "Parceiro",
    "compradores",
    "comissão",
    "cashback",
    "vendas totais",
]
HEADER_LINE = ",".join(HEADER)
VALID_CSV_LINE = "2024-03-01,A,Loja,5,R$ 10,R$ 2,R$ 100"

# Deliberately malformed cell values, mixed with unusual but valid ones.
EDGE_CASE_CELLS = {
    "date_text": [
        None,
        "NA",
        "2024-02-30",
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2024/03/05",
        "2024/03/05 10:00:00",
        "2024-03-05 23:59:59",
        "2024-03-05 24:00:00",
        "2024-03-05 10:00:60",
        "03/04/2025",
        "04/04/2025",
        "13/04/2025",
        "04/13/2025",
        "13/13/2025",
        "2024-3-5",
        " 2024-03-05",
        "2024-03-05\n",
        "２０２４-03-05",
        "2024-03/05",
        "2024-03-05T10:00:00",
        "ontem " * 500,
    ],
    "user_group": [None, "", "null", "A ", " NA"],
    "partner": [None, "#N/A N/A", "loja", "Loja "],
    "buyers": [
        None,
        "-1",
        "-0",
        "0",
        "007",
        "+5",
        "5.0",
        "1234567890",
        "999999999",
        "dez",
        " 5",
        "5\n",
        "٥",
    ],
    "commission": [
        None,
        "nan",
        "R$ 1.234,56",
        "R$ -5",
        "1.234",
        " R$ 5",
        "r$ 5",
        "R$ ...",
        "R$",
        "R$ .5.",
        "R$\t5",
        "R$\u00a05",
        "R$\u20035",
        "R$ 5 ",
        "R$ 5\n",
        "R$ +5",
        "R$ 5,",
        "R$ ,5",
        "R$ 1,2,3",
        "R$R$ 5",
        "R$ 1e3",
        "R.$ 5",
        "R$ 0",
        "Infinity",
        "5d",
    ],
    "cashback": ["<NA>", "R$ 0,50"],
    "total_sales": ["", "R$ 0", "muito"],
}


def build_edge_case_tables():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    experiments = _generate_experiments(rng)
    rows = _generate_experiment_rows(rng, experiments)
    catalog = _generate_catalog(sorted({row["experiment_id"] for row in rows}))
    return {
        "variant_days": _generate_variant_days(rng, experiments),
        "experiment_rows": rows,
        "experiment_catalog": catalog,
        "csv_files": _generate_csv_files(rng, experiments),
        "analysis_requests": _generate_requests(rng, catalog),
        "experiment_log": _generate_log(rng),
        "chat_messages": _generate_messages(rng, catalog),
    }


def samples_to_records(samples):
    """Convert an experiment's net revenue samples into seven-field CSV records."""
    return [
        [
            str(date(2024, 3, 1) + timedelta(day)),
            variant,
            "Loja",
            str(day % 7),
            _format_money(net_revenue + 500),
            "R$500",
            _format_money(9_000 * (day % 5)),
        ]
        for variant, sample in samples.items()
        for day, net_revenue in enumerate(sample)
    ]


def to_csv_text(records, **csv_options):
    """Serialize the records to a CSV string."""
    buffer = io.StringIO()
    csv.writer(buffer, **csv_options).writerows(records)
    return buffer.getvalue()


def _format_money(amount):
    return f"R$ {amount:,}".replace(",", ".")


def _generate_experiments(rng):
    def draw_normal(mean, n, stddev=60):
        return [round(rng.gauss(mean, stddev)) for _ in range(n)]

    def draw_exponential(scale, n):
        return [round(rng.expovariate(1 / scale)) for _ in range(n)]

    return [
        {"A": draw_normal(800, 40), "B": draw_normal(700, 35)},
        {"A": draw_normal(800, 9), "B": draw_normal(775, 11)},
        {
            "8": draw_normal(800, 25),
            "9": draw_normal(700, 25),
            "10": draw_normal(750, 20),
        },
        {
            "x": draw_normal(500, 12),
            "y": draw_normal(500, 12),
            "z": draw_normal(500, 12),
        },
        {
            "a": draw_exponential(100, 60),
            "B": draw_exponential(400, 50),
            "Ágil": draw_exponential(150, 70),
            "a|b": draw_exponential(110, 3),
        },
        {
            "zeros": [0] * 150 + [1, 2, 900],
            "coins": [rng.randint(0, 1) for _ in range(160)],
        },
        {"A": [5] * 9, "B": [5] * 9},
        {"A": [5] * 9, "B": [7] * 10},
        {"A": [3] * 8, "B": [3] * 8, "C": [3] * 8},
        {"A": [1] * 8, "B": [2] * 8, "C": [3] * 8},
        {"A": [1], "B": [2]},
        {"A": [1], "B": [2], "C": [3]},
        {"one": [9_000], "low": list(range(20)), "mid": list(range(100, 120))},
        {"A": [1, 3, 5], "B": [2, 4, 6]},
        {"A": [-30, -20, -10, -5], "B": [-65, 0]},
        {
            "few": rng.sample(range(0, 300, 2), 8),
            "many": rng.sample(range(101, 601, 2), 60),
        },
        {"～": draw_normal(100, 10, 10), "\U0001f600": draw_normal(100, 10, 10)},
        {"A": [3] * 27 + [2] * 13, "B": [0] * 8},
        {"A": list(range(30, 330)), "B": list(range(300))},
        {"alone": draw_normal(100, 15, 10)},
        *(
            {"A": draw_exponential(200, n), "B": draw_exponential(300, n + 1)}
            for n in (2, 4, 5, 7, 14, 21)
        ),
        {"rising": [10 * day + day % 3 for day in range(12)], "<flat & low>": [5] * 12},
        {"on a line": list(range(0, 50, 5)), "zeros": [0] * 10},
    ]


def _generate_variant_days(rng, experiments):
    rows = []
    for experiment_id, samples in enumerate(experiments * 2, 1):
        for variant_index, (variant, sample) in enumerate(samples.items()):
            for day, net_revenue in enumerate(sample):
                cashback = 100 * (variant_index + 1) + day % 3
                rows.append(
                    {
                        "experiment_id": experiment_id,
                        "obs_date": date(2024, 12, 20) + timedelta(day % 50),
                        "user_group": variant,
                        "partner": ("Loja", "Loja", "NA")[experiment_id % 3],
                        "buyers": rng.randint(0, 30),
                        "commission": net_revenue + cashback,
                        "cashback": cashback,
                        "total_sales": rng.choice([0, 4_000, 5_000, 8_000]),
                        "received_at": START_TIME
                        + timedelta(hours=rng.randint(0, 999)),
                    }
                )
    rows_to_corrupt = [row for row in rows if row["experiment_id"] > len(experiments)]
    for column in (
        "obs_date",
        "user_group",
        "partner",
        "buyers",
        "commission",
        "cashback",
        "total_sales",
    ):
        for row in rng.sample(rows_to_corrupt, 50):
            row[column] = None
        rows += [
            {**row, "experiment_id": -len(rows), column: None}
            for row in rows
            if row["experiment_id"] == 2
        ]
    for row in rng.sample(rows_to_corrupt, 4):
        row["partner"] = "Outra"
    for row in rng.sample(rows_to_corrupt, 120):
        rows.append(
            {
                **row,
                "received_at": row["received_at"]
                + timedelta(days=rng.choice([0, 400])),
            }
        )
    rng.shuffle(rows)
    return rows


def _generate_experiment_rows(rng, experiments):
    datasets = [samples_to_records(samples) for samples in experiments]
    datasets[0] += datasets[0][:3] * 2
    for column, values in EDGE_CASE_CELLS.items():
        for value in values:
            records = samples_to_records({"A": [1, 2], "B": [3]})
            records[0][CELLS.index(column)] = value
            datasets.append(records)
    datasets.append([[None] * 7, [""] * 7, ["NA"] * 7])
    records = [
        (experiment_id, record)
        for experiment_id, dataset in enumerate(datasets, 1)
        for record in dataset
    ]
    rng.shuffle(records)
    return [
        {
            "row_id": row_id,
            "experiment_id": experiment_id,
            **dict(zip(CELLS, record)),
            "received_at": START_TIME + timedelta(hours=rng.randint(0, 9)),
        }
        for row_id, (experiment_id, record) in enumerate(records, 1)
    ]


def _generate_catalog(experiment_ids):
    file_names = [
        "cupom_01_parceiroA.csv",
        "Cupom 01 parceiroA.csv",
        "cupom_01_parceiroa.CSV",
        "app-2x oLÁ_02.csv",
        "frete__02_parceiro_Sul.v2.csv",
        "d'Água_12_.csv",
        "PARCEIROx_1_parceiros-sul.csv",
        ".csv",
        "sem sufixo",
        "ponto.",
        " espaço .csv",
        "straße_ǆ_ΟΔΟΣ.csv",
        "100%s_[x]*.csv",
        "notas.csv.bak",
        "école_中文b.csv",
        "umnomemuitocompridoquenuncamaisacabadeverdade.csv",
    ]
    catalog_ids = [*experiment_ids[:-3], 9001, 9002]
    file_names += [
        f"ensaio_{i:03d}_parceiro{'ABC'[i % 3]}.csv" for i in range(len(catalog_ids))
    ]
    return [
        {
            "experiment_id": experiment_id,
            "folder_id": 1 if i < 30 else 2 + i % 9,
            "file_name": file_name,
            "added_at": START_TIME + timedelta(minutes=i % 4 * 10),
        }
        for i, (experiment_id, file_name) in enumerate(zip(catalog_ids, file_names))
    ]


def _generate_csv_files(rng, experiments):
    texts = [
        None,
        "",
        "\ufeff",
        "\n  \r\n",
        HEADER_LINE,
        f"\ufeff\n \n{HEADER_LINE}\r\n\r\n{VALID_CSV_LINE}",
        "\n" * 300 + f"{HEADER_LINE}\n{VALID_CSV_LINE}\n",
        f"{HEADER_LINE}\n{VALID_CSV_LINE},",
        f'{HEADER_LINE}\n"{VALID_CSV_LINE}\n' + f"{VALID_CSV_LINE}\n" * 9,
        f'{HEADER_LINE}\n{VALID_CSV_LINE}\n"',
        f'{HEADER_LINE}\n""\n,\n\t\nx',
        f"{HEADER_LINE}\n{VALID_CSV_LINE}".replace(",", ";"),
        f"{HEADER_LINE},Comissao.\n{VALID_CSV_LINE}",
        f"{HEADER_LINE},,?\n{VALID_CSV_LINE}",
        f"{HEADER_LINE},\n{VALID_CSV_LINE},-7",
        f'{HEADER_LINE},Nº ﬁnal,ｎota\n{VALID_CSV_LINE},5" tela,"a"b"\n{VALID_CSV_LINE},"NA", "x\n{VALID_CSV_LINE},"\n\n","""",',
        f'{HEADER_LINE},Nº ﬁnal,ｎota\n{VALID_CSV_LINE},5" tela,"a"b"\n{VALID_CSV_LINE},"NA", "x\n{VALID_CSV_LINE},"\r\n\n",""""',
        "date,User Group\n1,2",
    ]
    fuzz_tokens = [
        '"',
        '""',
        ",",
        ',"',
        '",',
        "\n",
        '"\n',
        '\n"',
        "\r\n",
        " ",
        "abc def ghi",
        "NA",
    ]
    wide_header = HEADER_LINE + "".join(f",c{i}" for i in range(9))
    texts += [
        f"{wide_header}\n" + "".join(rng.choices(fuzz_tokens, k=rng.randint(1, 150)))
        for _ in range(60)
    ]
    for samples in experiments[:16:3] + experiments[1:3]:
        column_order = rng.sample(range(8), 8)
        notes = itertools.cycle(["", 'disse "sim"', "a,b", "linha\n" * 40, "NA"])
        records = [
            [*HEADER, "Nota"],
            *([*record, next(notes)] for record in samples_to_records(samples)),
        ]
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        texts.append(
            to_csv_text(
                [[record[i] for i in column_order] for record in records],
                quoting=quoting,
            )
        )
    file_versions = [
        (i % 3, f"arquivo_{i}.csv", 0, text) for i, text in enumerate(texts)
    ]
    file_versions += [
        (1, name, 0, texts[-1])
        for name in ("a.CSV", "a.txt", "csv", "_a.csv", "a:b #?%20.csv", "a.csv.gz")
    ]

    base_records = samples_to_records(experiments[1])
    for name in ("de novo.csv", "De_Novo.csv", "outra vez.csv", "mais uma.csv"):
        for _ in range(6):
            text = (
                to_csv_text([HEADER, *rng.choices(base_records, k=15)])
                if rng.random() < 0.7
                else rng.choice(texts[:9])
            )
            file_versions.append((1, name, rng.randint(0, 3), text))
    return [
        {
            "file_id": file_id,
            "folder_id": folder_id,
            "file_name": name,
            "modified_at": START_TIME + timedelta(days),
            "file_text": text,
        }
        for file_id, (folder_id, name, days, text) in enumerate(file_versions, 1)
    ]


def _generate_requests(rng, catalog):
    requests = [
        {
            "request_id": request_id,
            "folder_id": rng.choice([entry["folder_id"]] * 9 + [77]),
            "requested_at": START_TIME + timedelta(minutes=rng.choice([10, 30, 99])),
            "dataset_path": rng.choice(
                ["{}"] * 4 + ["in/{}", "/a/b/{}", "{} ", "{}/"]
            ).format(entry["file_name"]),
            "experiment_name": rng.choice(
                [None, "", " ", "Meu Ensaio", "../../fora", "Ç" * 300]
            ),
            "partner": rng.choice([None, "", " Loja "]),
        }
        for request_id, entry in enumerate(
            catalog[:40] + catalog[-2:] + catalog[:1] * 20, 1
        )
    ]
    requests[5]["dataset_path"] = None
    return requests + rng.sample(requests, 10)


def _generate_log(rng):
    timestamps = [
        "2024-05-01T10:00:00Z",
        "2024-05-01T10:00:01Z",
        "2025-01-01T00:00:00Z",
        "1500-03-01T00:00:00Z",
    ] * 4
    timestamps += [
        None,
        "2024-02-30T10:00:00Z",
        "2024-05-01 10:00:00",
        "2024-05-01T24:00:00Z",
        "2024-05-01T10:00:00Z\n",
    ]
    values = [None, "", " x ", 'a,"b"\nc', "a\r\nb", "\\", '#\r\0"']
    rows = [
        {
            **{column: rng.choice(values) for column in LOG_COLUMNS},
            "experiment_name": rng.choice(
                ["Cupom 01 Parceiroa"] * 5
                + ["cupom 01 parceiroa", " ", "Ponto.", "", None]
            ),
            "decision": rng.choice([None, "", "Scale winner", "Inconclusive"]),
            "winning_variant": rng.choice([None, "A", "B"]),
            "logged_at": rng.choice(timestamps),
        }
        for _ in range(120)
    ]
    constant_rows = [
        dict.fromkeys(LOG_COLUMNS, value) for value in (None, "\uffff", "null")
    ]
    return [*rows, *rows[:15], *constant_rows, dict(zip(LOG_COLUMNS, LOG_COLUMNS))]


def _generate_messages(rng, catalog):
    numeric_inputs = [
        "1",
        "2",
        " 3\t",
        "0",
        "01",
        "02",
        "00",
        "12",
        "7",
        "25",
        "9" * 30,
        "0" * 30 + "2",
    ]
    text_inputs = [
        None,
        "",
        "\u00a0\t",
        "OLÁ",
        " help ",
        "cupom",
        "CSV",
        "frete-x",
        "água",
        "agua",
        "x y",
        "٢",
        "parceirob 00",
        "100%s",
        "[x]*",
        ".c",
        "umnomemuitocompridoquenuncamaisacabade",
        "umnomemuitocompridoquenuncamaisacabaXX",
        "nada " * 400 + "frete",
    ]
    base_reply = {
        "intent": "analyze",
        "dataset": catalog[1]["file_name"],
        "ambiguous": None,
        "message": "é já",
    }
    overrides = [
        {},
        {"intent": "help"},
        {"intent": "exit"},
        {"intent": "Other"},
        {"intent": 3},
        {"dataset": "ponto."},
        {"dataset": ["x"]},
        {"ambiguous": ["b", "a"]},
        {"ambiguous": []},
        {"ambiguous": ["a", 1]},
        {"ambiguous": ["a", None]},
        {"ambiguous": '["a"]'},
        {"message": {"a": 1}},
        {"message": ""},
    ]
    reply_json = json.dumps(base_reply)
    replies = [json.dumps(base_reply | override) for override in overrides] + [
        None,
        "",
        "{}",
        "null",
        "[{}]",
        '"x"',
        "{}]",
        "{},{}",
        reply_json[:-3],
        f"Segue: {reply_json}",
        f"{reply_json} ok",
        f"```json\n{reply_json}\n```",
        f"\u00a0```\r\n{reply_json}\r\n \t``` fim\n",
        f"{reply_json}\n```",
        f"```{reply_json}```",
        "{'intent': 'exit'}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"Intent": "exit"}',
        '{"intent": "help", "intent": "exit"}',
    ]
    message_ids = iter(rng.sample(range(1, 10_000), 9_999))
    rows = []
    for session_id, n_messages in enumerate(
        [400, 300, 150, 41, 40, *rng.choices(range(1, 12), k=60)]
    ):
        for _ in range(n_messages):
            is_reply = session_id > 0 and rng.random() < 0.3
            user_inputs = (
                numeric_inputs
                if session_id == 0 or rng.random() < 0.5
                else text_inputs + ["Sair "] * (session_id > 1)
            )
            rows.append(
                {
                    "message_id": next(message_ids),
                    "session_id": session_id,
                    "folder_id": rng.choice([1] * 8 + [2, 99]),
                    "sent_at": START_TIME + timedelta(minutes=rng.randint(0, 60)),
                    "speaker": "assistant" if is_reply else "user",
                    "body": rng.choice(replies if is_reply else user_inputs),
                }
            )
    return (
        rows
        + rng.sample(rows, 50)
        + _generate_model_sessions(rng, catalog, message_ids)
    )


def _generate_model_sessions(rng, catalog, message_ids):
    """Generate sessions where nearly every request has a reply, often a candidate list to select from by number."""
    file_names = [entry["file_name"] for entry in catalog[:24]] + ["absent.csv", ""]
    static_replies = [
        '{"intent": "analyze"}',
        '{"intent": "greeting"}',
        '{"intent": "help", "n": -0.' + "7" * 1200 + "e123}",
        '{"intent": "help", "n": ' + "9" * 1200 + r', "message": "12345 \" 67890"}',
        '{"n": 0' + "1" * 1200 + "}",
    ]
    rows = []
    for session_id, n_turns in enumerate([150, 30, 30, 30, 30], 100):
        for turn in range(n_turns):
            base_reply = {
                "intent": "analyze",
                "dataset": rng.choice([None, "", rng.choice(file_names)]),
            }
            replies = [
                json.dumps(base_reply | {"ambiguous": rng.choices(file_names, k=3)})
            ] * 12 + static_replies
            bodies = {
                "user": rng.choice(["1", " 02 ", "3", "4", "0", " qual? "]),
                "assistant": rng.choice(
                    replies + ['{"intent": "exit"}'] * (session_id > 100)
                ),
            }
            rows += [
                {
                    "message_id": next(message_ids),
                    "session_id": session_id,
                    "folder_id": 1,
                    "speaker": speaker,
                    "sent_at": START_TIME + timedelta(minutes=2 * turn + delay),
                    "body": body,
                }
                for delay, (speaker, body) in enumerate(bodies.items(), 1)
                if rng.random() < 0.95
            ]
    return rows
