"""Tests for the chat session queries. All chat messages in this module are synthetic."""

import re
from collections import Counter
from datetime import timedelta

import pytest

from tests.brute_force import sessions as brute
from tests.facts import INTENTS
from tests.odd_tables import START_TIME
from tests.support import Tables, assert_rows_equal, collect, group_rows
from variantry.operators.chat import cues
from variantry.queries import chat


def build_conversation(*bodies, session_id=1, speakers=("user",)):
    return [
        {
            "message_id": 1000 * session_id + n,
            "session_id": session_id,
            "folder_id": 1,
            "body": body,
            "sent_at": START_TIME + timedelta(minutes=n),
            "speaker": speakers[n % len(speakers)],
        }
        for n, body in enumerate(bodies)
    ]


def test_session_replay_matches_reference(spark, tables):
    expected = brute.replayed(tables)
    assert {turn["action"] for turn in expected} >= {
        "pick",
        "out_of_range",
        "ignored",
        "analyze",
    }
    assert_rows_equal(chat.replay_chat_sessions(spark, tables.folder), expected)


def test_parses_model_replies(spark, tables):
    entries = brute.catalog_entries_by_name(tables)
    expected = []
    for message in (
        message for messages in brute.sessions(tables).values() for message in messages
    ):
        if message["speaker"] == "assistant":
            fields = brute.parse_reply_fields(message["body"])
            entry = entries.get((message["folder_id"], fields["dataset"]))
            is_available = (
                entry
                and entry["file_name"].endswith(".csv")
                and entry["added_at"] <= message["sent_at"]
            )
            expected.append(
                message
                | fields
                | {"experiment_id": entry["experiment_id"] if is_available else None}
            )
    assert_rows_equal(chat.parse_model_replies(spark, tables.folder), expected)


def test_intent_labels_come_from_next_message(spark, tables):
    expected = []
    for messages in brute.sessions(tables).values():
        for message, next_message in zip(messages, [*messages[1:], {"speaker": None}]):
            if message["speaker"] == "user" and (message["body"] or "").strip():
                reply = brute.parse_reply_fields(
                    next_message["body"]
                    if next_message["speaker"] == "assistant"
                    else None
                )
                label = (
                    reply["intent"]
                    if reply["parsed"] and reply["intent"] in INTENTS
                    else None
                )
                expected.append(
                    message
                    | {
                        "logged_intent": label,
                        "held_out": message["session_id"] % 5 == 0,
                    }
                )
    result = collect(chat.learn_chat_intents(spark, tables.folder))
    assert {row.pop("predicted_intent") for row in result} <= set(INTENTS)
    assert_rows_equal(result, expected)


def test_classifier_beats_majority_class_baseline_on_held_out_sessions(spark, sample):
    labelled = collect(
        chat.learn_chat_intents(spark, sample.folder).filter(
            "logged_intent IS NOT NULL"
        )
    )
    [(majority_label, _)] = Counter(
        row["logged_intent"] for row in labelled if not row["held_out"]
    ).most_common(1)
    held_out = [row for row in labelled if row["held_out"]]
    accuracy = sum(
        row["predicted_intent"] == row["logged_intent"] for row in held_out
    ) / len(held_out)
    assert (
        accuracy
        >= sum(row["logged_intent"] == majority_label for row in held_out)
        / len(held_out)
        + 0.25
    )


@pytest.mark.parametrize("session_id, predicted", [(5, "unclear"), (6, "exit")])
def test_held_out_sessions_are_excluded_from_training(
    spark, tmp_path, session_id, predicted
):
    turns = build_conversation(
        "até logo",
        '{"intent": "exit"}',
        " ATÉ LOGO\t",
        session_id=session_id,
        speakers=("user", "assistant"),
    )
    result_df = chat.learn_chat_intents(
        spark, Tables.write(tmp_path, chat_messages=turns).folder
    )
    assert [row.predicted_intent for row in result_df.collect()] == [predicted] * 2


def test_resolves_freeform_requests(spark, tiny_limits, tmp_path):
    file_names = [
        "frete_01_parceiroA.csv",
        "inverno_02_parceiroB.csv",
        "promoção_07_Sul.csv",
        "promoção_08_Norte.csv",
    ]
    catalog = [
        {"experiment_id": n, "folder_id": 1, "file_name": name, "added_at": START_TIME}
        for n, name in enumerate(file_names, 1)
    ]
    expected_turns = [
        ("run the previous one", "none", None),
        ("analyze partner B", "name", 2),
        ("what is the weather like?", "none", None),
        ("refaça aquele último", "history", 2),
        ("analyze dataset 1", "name", 1),
        ("quero a PROMOCAO", "ambiguous", None),
        ("a segunda", "pick", 4),
        ("the second one", "position", 2),
        ("promoção do parceiro sul", "name", 3),
        ("same again", "history", 3),
        ("the ninth", "none", None),
        ("tchau", "none", None),
        ("partner A", "none", None),
    ]
    turns = build_conversation(
        *(body for body, _, _ in expected_turns)
    ) + build_conversation("that dataset", session_id=2)
    tables = Tables.write(tmp_path, chat_messages=turns, experiment_catalog=catalog)
    result = sorted(chat.resolve_chat_references(spark, tables.folder).collect())
    assert [(row.basis, row.experiment_id) for row in result] == [
        turn[1:] for turn in expected_turns
    ] + [("none", None)]


def resolve_messages(spark, folder, file_names, bodies, added_at=()):
    catalog = [
        {
            "experiment_id": n,
            "folder_id": 1,
            "file_name": name,
            "added_at": dict(added_at).get(name, START_TIME),
        }
        for n, name in enumerate(file_names, 1)
    ]
    tables = Tables.write(
        folder,
        freeform_messages=build_conversation(*bodies),
        experiment_catalog=catalog,
    )
    return [
        row[2:]
        for row in sorted(
            chat.resolve_freeform_messages(spark, tables.folder).collect()
        )
    ]


def test_resolves_positions_and_names_and_ignores_small_talk(spark, tmp_path):
    file_names = [f"cupom_{n:04}_parceiroSul.csv" for n in range(3, 25)]
    file_names += [
        "frete_0100_parceiroB.csv",
        "frete_0101_Norte.csv",
        "frete_0102_parceiroNorte.csv",
        "aaa.csv",
    ]
    expected_turns = [
        ("the first one", "position", 1),
        ("the 11th", "position", 11),
        ("o décimo segundo", "position", 12),
        ("the twenty-first one", "position", 21),
        ("dataset 4", "position", 4),
        ("número 7 da lista", "position", 7),
        ("the last one listed", "position", 25),
        ("the 26th", "none", None),
        ("open serial number 0004", "name", 2),
        ("frete", "ambiguous", None),
        ("first analyze partner B", "name", 23),
        ("frete", "ambiguous", None),
        ("the last one", "pick", 25),
        ("partner Norte", "ambiguous", None),
        ("o 1º", "pick", 24),
        ("the last one", "history", 24),
        ("volto na segunda-feira", "none", None),
        ("give me a second", "none", None),
        ("I was away last week", "none", None),
        ("somos 4 na equipe", "none", None),
        ("o cupom da Norte", "none", None),
        ("Esse, de novo!", "history", 24),
        ("5", "position", 5),
    ]
    result = resolve_messages(
        spark,
        tmp_path,
        file_names,
        [turn[0] for turn in expected_turns],
        {"aaa.csv": START_TIME + timedelta(days=9)},
    )
    assert (
        list(zip((turn[0] for turn in expected_turns), *zip(*result))) == expected_turns
    )


def test_extracts_list_positions_in_english_and_portuguese(spark):
    expected_positions = {
        "the nineteenth file": 19,
        "fortieth": 40,
        "the ninety ninth one": 99,
        "the hundredth": 100,
        "now the hundred and fifty-third dataset": 153,
        "the two thousand three hundred and first": 2301,
        "take the 1042nd on the list": 1042,
        "abra a centesima trigesima quarta planilha": 134,
        "o milesimo nono": 1009,
        "a 12ª": 12,
        "o ultimo da lista": -1,
        "this is my first time here": None,
        "so um segundo": None,
        "a reuniao ficou para quinta": None,
        "a quinta-feira": None,
        "one second, do it": None,
    }
    df = spark.createDataFrame(zip(expected_positions), "text string")
    assert (
        dict(df.select("text", cues.extract_list_position(df.text)).collect())
        == expected_positions
    )


def test_freeform_messages_resolve_files_by_serial_number(spark, sample):
    resolved = {
        row.message_id: row
        for row in chat.resolve_freeform_messages(spark, sample.folder).collect()
    }
    assert {row.basis for row in resolved.values()} == {
        "pick",
        "name",
        "ambiguous",
        "history",
        "position",
        "none",
    }
    entries_by_folder = group_rows(sample.rows("experiment_catalog"), "folder_id")
    is_correct = []
    for message in sample.rows("freeform_messages"):
        if serial := re.search("[0-9]{4,}", message["body"] or ""):
            candidate_ids = [
                entry["experiment_id"]
                for entry in entries_by_folder[message["folder_id"]]
                if entry["added_at"] <= message["sent_at"]
                and serial[0] in entry["file_name"]
                and entry["file_name"].endswith(".csv")
            ]
            is_correct += [
                resolved[message["message_id"]].experiment_id
                in (candidate_ids or [None])
            ] * (len(candidate_ids) < 2)
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_resolves_best_match_among_datasets_available_at_request_time(spark, tmp_path):
    file_names = [
        "frete_norte.csv",
        "frete_leste.csv",
        "frete_sul.csv",
        "frete_oeste.csv",
    ]
    catalog = [
        {
            "experiment_id": n,
            "folder_id": 1,
            "file_name": name,
            "added_at": START_TIME + timedelta(minutes=n),
        }
        for n, name in enumerate(file_names, 1)
    ]
    tables = Tables.write(
        tmp_path,
        chat_messages=build_conversation(*["frete do sul"] * 5),
        experiment_catalog=catalog,
    )
    result = sorted(chat.resolve_chat_references(spark, tables.folder).collect())
    assert [row[2:] for row in result] == [
        ("none", None),
        ("name", 1),
        ("ambiguous", None),
        ("name", 3),
        ("name", 3),
    ]


def test_name_resolution_agrees_with_hosted_model_more_than_keyword_matching(
    spark, sample
):
    # The logged replies are noisy: one in five names another file even when the user typed the exact name.
    entries = brute.catalog_entries_by_name(sample)
    logged_ids = {}
    for messages in brute.sessions(sample).values():
        for message, next_message in zip(messages, messages[1:]):
            if entry := entries.get(
                (
                    message["folder_id"],
                    brute.parse_reply_fields(next_message["body"])["dataset"],
                )
            ):
                logged_ids[message["message_id"]] = entry["experiment_id"]

    def compare_with_logged(rows):
        return [
            row["experiment_id"] == logged_ids[row["message_id"]]
            for row in rows
            if row["message_id"] in logged_ids
        ]

    name_agreement = compare_with_logged(
        collect(
            chat.resolve_chat_references(spark, sample.folder).filter("basis = 'name'")
        )
    )
    keyword_agreement = compare_with_logged(
        turn for turn in brute.replayed(sample) if turn["action"] == "analyze"
    )
    assert sum(name_agreement) > sum(keyword_agreement)
    assert sum(name_agreement) / len(name_agreement) > sum(keyword_agreement) / len(
        keyword_agreement
    )


def test_routing_audit(spark, tables):
    entries = brute.catalog_entries_by_name(tables)
    counts_by_folder = {}
    matches = {row["message_id"]: row for row in tables.sql(chat.KEYWORD_MATCHES_SQL)}
    message_pairs = (
        pair
        for messages in brute.sessions(tables).values()
        for pair in zip(messages, messages[1:])
    )
    for request, response in message_pairs:
        if request["message_id"] not in matches or response["speaker"] != "assistant":
            continue
        match = matches[request["message_id"]]
        reply = brute.parse_reply_fields(response["body"])
        entry = entries.get((response["folder_id"], reply["dataset"]))
        is_available = (
            bool(entry)
            and entry["file_name"].endswith(".csv")
            and entry["added_at"] <= response["sent_at"]
        )
        analyze_intent = (
            "analyze"
            if reply["dataset"] is not None
            else "ambiguous" if reply["ambiguous"] else "unclear"
        )
        intent_mapping = {
            "analyze": analyze_intent,
            "exit": "exit",
            "greeting": "greeting",
            "help": "greeting",
        }
        counts_by_folder.setdefault(
            request["folder_id"], Counter(folder_id=request["folder_id"])
        ).update(
            {
                "n_answered": 1,
                "n_unparsed": not reply["parsed"],
                "n_unknown_dataset": reply["dataset"] is not None and not is_available,
                "n_same_intent": reply["parsed"]
                and intent_mapping.get(reply["intent"], "unclear") == match["intent"],
                "n_both_chose": is_available and match["intent"] == "analyze",
                "n_same_choice": is_available
                and match["experiment_id"] == entry["experiment_id"],
            }
        )
    assert_rows_equal(
        chat.audit_chat_routing(spark, tables.folder), counts_by_folder.values()
    )
