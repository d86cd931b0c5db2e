"""Tests for report findings, narratives and LLM prompts."""

from tests.brute_force import experiments as brute
from tests.support import assert_in_order, assert_rows_equal, collect, group_rows
from variantry.queries import reports
from variantry.queries.variants import VARIANT_METRICS_SQL


def expected_findings(samples):
    overall = brute.headline(samples)
    normality = {name: brute.shapiro_wilk(sample) for name, sample in samples.items()}
    lines = [
        *(
            test
            | {
                "kind": "normality",
                "group_a": name,
                "test_method": "shapiro_wilk",
                "significant": test["is_normal"],
            }
            for name, test in normality.items()
        ),
        overall | {"kind": "primary" if len(samples) == 2 else "omnibus"},
        *(pair | {"kind": "pair"} for pair in brute.bonferroni(samples)),
    ]
    null_fields = dict.fromkeys(["group_a", "group_b", "effect_d"])
    return [
        null_fields | line | {"line_no": n, "verdict": line["significant"]}
        for n, line in enumerate(lines, 1)
    ]


def test_findings(spark, tables):
    expected = list(brute.map_experiments(tables, expected_findings, 2))
    result = collect(reports.report_findings(spark, tables.folder))
    texts = {
        (row["experiment_id"], row["line_no"]): row.pop("line_text") for row in result
    }
    assert_rows_equal(result, expected)
    formats = {
        "group_a": "",
        "group_b": "",
        "p_value": ".6f",
        "effect_d": "z.4f",
        "adjusted_alpha": ".4f",
    }
    for line in expected:
        ci_formats = (
            {"ci_lower": "z.2f", "ci_upper": "z.2f"}
            if line["kind"] == "primary"
            else {}
        )
        text = texts[line["experiment_id"], line["line_no"]]
        for column, format_spec in (formats | ci_formats).items():
            assert line.get(column) is None or format(line[column], format_spec) in text


def test_template_narratives(spark, tables):
    metrics = group_rows(tables.sql(VARIANT_METRICS_SQL), "experiment_id", "user_group")
    result = collect(reports.template_narratives(spark, tables.folder))
    texts = {
        row["experiment_id"]: (row.pop("justification"), row.pop("narrative"))
        for row in result
    }
    expected = []
    for row in brute.feed_decisions(tables):
        [winner] = metrics[row["experiment_id"], row["winning_variant"]]
        expected.append(
            row
            | {
                "winner_buyers": winner["total_buyers"],
                "winner_margin": winner["net_margin"],
            }
        )

        justification, narrative = texts[row["experiment_id"]]
        assert f"{row['p_value']:.4f}" in justification
        assert (row["magnitude"] in justification) == (
            row["recommendation"] != "collect_more_data"
        )
        if row["effect_d"] is not None:
            assert (f"d = {row['effect_d']:z.3f}" in justification) == (
                row["recommendation"] != "inconclusive"
            )
        assert justification.startswith(row["winning_variant"]) or not row["practical"]
        assert narrative.endswith(justification)
        assert_in_order(
            narrative,
            [
                str(row["n_variants"]),
                *row["group_names"],
                row["winning_variant"],
                f"{row['winner_net_revenue']:,.2f}",
                f"{winner['total_buyers']:,}",
                (
                    "is statistically significant"
                    if row["significant"]
                    else "is not statistically significant"
                ),
            ],
        )
    assert_rows_equal(result, expected)


def test_narratives_fall_back_to_template_without_model(spark, odd):
    result = collect(reports.model_narratives(spark, odd.folder))
    assert {row["narrative_source"] for row in result} == {"template"}
    assert len(result) == len(brute.feed_decisions(odd))


def test_narratives_use_model_response_and_fall_back_on_error(spark, odd):
    def model_factory():
        # LLM stub that echoes the prompt's decision line, or times out on inconclusive experiments.
        def stub_model(prompt):
            if "inconclusive" in prompt:
                raise TimeoutError("no answer")
            return prompt[prompt.index("Decision:") :].splitlines()[0]

        return stub_model

    result = group_rows(
        collect(reports.model_narratives(spark, odd.folder, model_factory)),
        "experiment_id",
    )
    for decision in brute.feed_decisions(odd):
        [row] = result[decision["experiment_id"]]
        assert f"R$ {decision['winner_net_revenue']:,.2f}" in row["prompt"]
        if decision["recommendation"] == "inconclusive":
            assert (row["narrative_source"], row["model_error"]) == (
                "template",
                "TimeoutError: no answer",
            )
            assert row["narrative"].startswith("The experiment compared")
        else:
            assert (
                row["narrative_source"] == "model"
                and f"Winner: {decision['winning_variant']}." in row["narrative"]
            )


def test_narratives_fall_back_to_template_when_model_init_fails(spark, odd):
    def model_factory():
        raise ConnectionError("no route")

    rows = (
        reports.model_narratives(spark, odd.folder, model_factory)
        .select("narrative_source", "model_error")
        .collect()
    )
    assert rows == [("template", "ConnectionError: no route")] * len(
        brute.feed_decisions(odd)
    )
