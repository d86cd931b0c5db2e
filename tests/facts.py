"""Expected constants, defined independently of the library so that an incorrect library constant fails a test."""

MONEY_CELLS = ("commission", "cashback", "total_sales")
CELLS = ("date_text", "user_group", "partner", "buyers", *MONEY_CELLS)
REQUIRED_COLUMNS = ("date", *CELLS[1:])

# Cell values that are treated as null.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Portuguese header aliases for the required columns.
SYNONYMS = {
    "data": "date",
    **{
        f"{group}_de_{user}": "user_group"
        for group in ("grupo", "grupos")
        for user in ("usuario", "usuarios")
    },
    "parceiro": "partner",
    "compradores": "buyers",
    "comissao": "commission",
    "vendas_totais": "total_sales",
}

# Ratio columns of a prepared row, as (numerator, denominator, decimal places).
ROW_RATIOS = {
    "sales_per_buyer": ("total_sales", "buyers", 2),
    "commission_per_buyer": ("commission", "buyers", 2),
    "cashback_per_buyer": ("cashback", "buyers", 2),
    "net_revenue_per_buyer": ("net_revenue", "buyers", 2),
    "commission_pct": ("commission", "total_sales", 4),
    "cashback_pct": ("cashback", "commission", 4),
    "net_margin": ("net_revenue", "total_sales", 4),
}

# Display label for each recommendation in the experiment log.
DECISION_LABELS = {
    "scale_treatment": "Scale winner",
    "keep_control": "Keep current experiment",
    "collect_more_data": "Collect more data",
    "inconclusive": "Inconclusive",
}

INTENTS = ("analyze", "exit", "greeting", "help", "unclear")
INTERIM_ALPHA_LEVELS = (0.0000011, 0.00079, 0.00736, 0.02203, 0.04225)
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
