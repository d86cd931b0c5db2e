"""Reference implementations that replay chat sessions one message at a time."""

import json
import re
from functools import cache

from tests.support import group_rows
from variantry.queries.chat import KEYWORD_MATCHES_SQL


@cache
def sessions(tables):
    """Deduplicate messages by id and group them by session in chronological order."""
    deduped = {
        message["message_id"]: message for message in tables.rows("chat_messages")
    }
    return group_rows(
        sorted(deduped.values(), key=lambda row: (row["sent_at"], row["message_id"])),
        "session_id",
    )


def catalog_entries_by_name(tables):
    return {
        (entry["folder_id"], entry["file_name"]): entry
        for entry in tables.rows("experiment_catalog")
    }


@cache
def replayed(tables):
    matches = {row["message_id"]: row for row in tables.sql(KEYWORD_MATCHES_SQL)}
    catalog = catalog_entries_by_name(tables)
    turns = []
    for messages in sessions(tables).values():
        options, ended = [], False
        for message in (
            message for message in messages if message["message_id"] in matches
        ):
            match = matches[message["message_id"]]
            text = message["body"].strip()
            experiment_id = None
            if ended:
                action = "ignored"
            elif not (options and re.fullmatch("[0-9]+", text)):
                action = match["intent"]
                experiment_id = match["experiment_id"]
                ended = match["intent"] == "exit"
                names = match["candidates"] if action == "ambiguous" else []
                options = [
                    catalog[message["folder_id"], name]["experiment_id"]
                    for name in names
                ]
            elif int(text) - 1 in range(len(options)):
                action = "pick"
                experiment_id = options[int(text) - 1]
                options = []
            else:
                action = "out_of_range"
            turns.append(
                message
                | {
                    "action": action,
                    "experiment_id": experiment_id,
                    "n_open": len(options),
                }
            )
    return turns


def session_states(tables):
    turns_by_session = group_rows(replayed(tables), "session_id")
    for session_id, messages in sessions(tables).items():
        turns = turns_by_session[session_id]
        selected_ids = [
            turn["experiment_id"]
            for turn in turns
            if turn["action"] in ("analyze", "pick")
        ]
        yield {
            "session_id": session_id,
            "n_messages": len(messages),
            "n_analyses": len(selected_ids),
            "last_experiment_id": selected_ids[-1] if selected_ids else None,
            "n_open": turns[-1]["n_open"] if turns else 0,
            "ended": any(turn["action"] == "exit" for turn in turns),
        }


@cache
def followed(tables):
    """Replay sessions that have assistant replies, deriving each user turn's action from the reply that follows it."""
    catalog = catalog_entries_by_name(tables)
    turns = []
    for messages in sessions(tables).values():
        if "assistant" not in group_rows(messages, "speaker"):
            continue
        options, source_reply, ended = [], None, False
        for message, next_message in zip(messages, [*messages[1:], {"speaker": None}]):
            text = (message["body"] or "").strip()
            file_name = None
            experiment_id = None
            if message["speaker"] != "user" or not text:
                continue
            reply = parse_reply_fields(
                next_message["body"] if next_message["speaker"] == "assistant" else None
            )
            is_selection = bool(options and re.fullmatch("[0-9]+", text))
            if ended:
                action = "ignored"
            elif is_selection and int(text) - 1 in range(len(options)):
                action = "pick"
                file_name = options[int(text) - 1]
                options = []
            elif is_selection:
                action = "out_of_range"
            elif reply["intent"] != "analyze":
                action = (
                    reply["intent"]
                    if reply["intent"] in ("exit", "greeting", "help")
                    else "unclear"
                )
                options, ended = [], action == "exit"
            elif reply["dataset"]:
                action = "analyze"
                file_name = reply["dataset"]
                options = []
                source_reply = next_message
            else:
                options = reply["ambiguous"] or []
                source_reply = next_message
                action = "ambiguous" if options else "no_match"
            if file_name is not None:
                entry = catalog.get((source_reply["folder_id"], file_name))
                is_available = (
                    entry
                    and file_name.endswith(".csv")
                    and entry["added_at"] <= source_reply["sent_at"]
                )
                action, experiment_id = (
                    (action, entry["experiment_id"])
                    if is_available
                    else ("not_found", None)
                )
            turns.append(
                message
                | {
                    "action": action,
                    "experiment_id": experiment_id,
                    "n_open": len(options),
                    "parsed": reply["parsed"],
                    "reaches_model": action != "ignored" and not is_selection,
                }
            )
    return turns


def parse_reply_fields(body):
    text = (body or "").strip()
    try:
        reply = json.loads(
            re.sub(r"(?m)^[^\S\n]*```.*", "", text) if text[:3] == "```" else text,
            parse_constant=int,
        )
    except ValueError:
        reply = None
    fields = reply if isinstance(reply, dict) else {}
    str_fields = {
        name: value for name, value in fields.items() if isinstance(value, str)
    }
    names = fields.get("ambiguous")
    return {
        "parsed": isinstance(reply, dict),
        "intent": str_fields.get("intent", "unclear"),
        "dataset": str_fields.get("dataset"),
        "ambiguous": (
            names
            if isinstance(names, list) and all(isinstance(name, str) for name in names)
            else None
        ),
        "reply_text": str_fields.get("message"),
    }
