"""Resolve free-form English or Portuguese requests to datasets without a hosted model.

The first matching rule determines the result's ``basis``:

``pick``
    While a candidate list is open: a bare number, or a position ("the second one") with no dataset named.
``name``
    One dataset's name shares more tokens with the request than any other.
``ambiguous``
    Several names match equally well. They become the open candidate list.
``history``
    A back-reference ("the previous one", "aquele último"), resolved to the session's most recent dataset.
``position``
    A position with no list open, resolved against the folder's listing as of request time.
``none``
    Nothing matches, or the session has ended.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantry.functions.names import PARTNER_PREFIX, file_stem
from variantry.functions.text import WHITE_SPACE, fold_accents
from variantry.operators.chat import cues, keywords, replay
from variantry.operators.chat.candidates import (
    Candidates,
    distinct_searches,
    paged_listing,
)
from variantry.operators.chat.messages import MESSAGE_ORDER, SESSION, user_requests
from variantry.scaling.concurrency import run_concurrently
from variantry.scaling.hot_keys import join_lookup, salted_join
from variantry.scaling.ordered import last_non_null_aggregate, with_running_aggregates
from variantry.scaling.scratch import materialize

_TOKEN_PATTERN = r"[\p{L}0-9]{2,}+|[0-9]"
_IS_NUMBER = "token RLIKE '^[0-9]+$'"
_PARTNER_PATTERN = rf"(?<![a-z])(?:partner|{PARTNER_PREFIX})[ _-]*+"
# Generic words that apply to any dataset and so don't help identify one.
_STOP_WORDS = (
    "dataset",
    "experiment",
    "experimento",
    "test",
    "teste",
    "trial",
    "ensaio",
    "csv",
    "the",
    "of",
    "da",
    "de",
    "do",
)


def resolve_requests(
    messages: DataFrame, catalog: DataFrame, ends_at_exit: bool = True
) -> DataFrame:
    """Return one row per non-blank user message, with its resolved ``experiment_id`` and ``basis``.

    If ``ends_at_exit`` is false, exit commands are treated as greetings and do not end the session.
    """
    spark, parsed_requests = messages.sparkSession, _with_cues(user_requests(messages))
    parsed_requests = (
        parsed_requests
        if ends_at_exit
        else parsed_requests.replace("exit", "greeting", "command")
    )
    requests, listing = run_concurrently(
        spark,
        lambda: materialize(parsed_requests, "requests"),
        lambda: paged_listing(catalog),
    )
    name_candidates, folder_candidates = run_concurrently(
        spark,
        lambda: Candidates(
            listing, find_best_matches(distinct_searches(requests), listing)
        ),
        lambda: Candidates.of_whole_folders(listing),
    )
    number = F.coalesce("number", F.when(F.col("intent") == "unclear", F.col("place")))
    replayed = materialize(
        replay.replay(
            name_candidates.with_intent(requests).withColumn("number", number),
            name_candidates,
        ),
        "replayed",
    )

    uses_history = f"action = 'unclear' AND points_back AND nvl(number, {cues.LAST_POSITION}) = {cues.LAST_POSITION}"
    position_requests = replayed.filter(
        f"action = 'unclear' AND number IS NOT NULL AND NOT ({uses_history})"
    )
    position_matches = folder_candidates.entries_at(
        position_requests.withColumn("search", F.col("folder_id"))
    ).toDF("message_id", "placed")
    resolved = replayed.join(position_matches, "message_id", "left").selectExpr(
        "session_id",
        *MESSAGE_ORDER,
        "nvl(experiment_id, placed) AS named",
        f"""CASE WHEN action IN ('pick', 'ambiguous') THEN action
                 WHEN action = 'analyze' THEN 'name'
                 WHEN {uses_history} THEN 'history'
                 WHEN placed IS NOT NULL THEN 'position'
                 ELSE 'none'
            END AS basis""",
    )
    with_history = with_running_aggregates(
        materialize(resolved, "resolved"),
        SESSION,
        MESSAGE_ORDER,
        previous=last_non_null_aggregate("named"),
    )
    return with_history.selectExpr(
        "message_id",
        "session_id",
        "IF(basis = 'history' AND previous IS NULL, 'none', basis) AS basis",
        "IF(basis = 'history', previous, named) AS experiment_id",
    )


def find_best_matches(searches: DataFrame, listing: DataFrame) -> DataFrame:
    """For each search, find the datasets in its folder whose names share the most tokens with it.

    ``beaten_at`` is the time a higher-scoring match was first added. Search tokens fall into three types: numbers,
    partners, and other words found in the folder's file names. A name matches only if it shares a token of every
    type present in the search. A token is a partner if it follows a partner prefix in any name in the listing.
    """
    normalized_name = fold_accents(file_stem("file_name"))
    partner_tokens = _tokenize(
        F.regexp_substr(normalized_name, F.lit(f"{_PARTNER_PATTERN}[a-z]+"))
    )
    partners = listing.select(
        F.explode(partner_tokens).alias("token"), F.lit(True).alias("is_partner")
    ).distinct()
    # Treat a short number in mid-sentence as a quantity, unless it follows 'dataset', 'number' or 'numero'.
    quantity_pattern = r"(?<= )(?<!dataset |number |numero )[1-9][0-9]{0,2}(?= [a-z])"
    tokenized_searches = searches.withColumn(
        "token", F.explode(_tokenize(F.regexp_replace("text", quantity_pattern, "")))
    ).drop("text")
    search_tokens, name_tokens = run_concurrently(
        listing.sparkSession,
        lambda: materialize(
            join_lookup(tokenized_searches, partners, ["token"], "left"), "tokens"
        ),
        lambda: materialize(
            listing.withColumn("token", F.explode(_tokenize(normalized_name))), "offers"
        ),
    )
    is_partner = "is_partner IS NOT NULL"
    token_types = F.expr(
        f"struct(bool_or({_IS_NUMBER}), bool_or({is_partner}), bool_or(NOT ({_IS_NUMBER} OR {is_partner})))"
    )
    vocabulary = name_tokens.select(
        "folder_id", "token", F.lit(True).alias("is_known")
    ).distinct()
    relevant_tokens = search_tokens.join(
        vocabulary, ["folder_id", "token"], "left"
    ).filter(f"is_known OR {_IS_NUMBER} OR {is_partner}")
    required_types = relevant_tokens.groupBy("search").agg(token_types.alias("kinds"))
    shared_tokens = salted_join(
        search_tokens, name_tokens, ["folder_id", "token"], spread_by="search"
    ).groupBy("search", *listing.columns)
    matches = shared_tokens.agg(
        F.count("*").alias("n_shared"), token_types.alias("kinds")
    ).join(required_types, ["search", "kinds"], "semi")
    scored_matches = materialize(matches, "scored")

    higher_score_window = (
        Window.partitionBy("search")
        .orderBy(F.desc("n_shared"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scores = scored_matches.groupBy("search", "n_shared").agg(
        F.min("added_at").alias("reached_at")
    )
    match_intervals = scored_matches.join(
        scores.withColumn("beaten_at", F.min("reached_at").over(higher_score_window)),
        ["search", "n_shared"],
    )
    return match_intervals.filter("(beaten_at <= added_at) IS NOT TRUE")


def _with_cues(requests: DataFrame) -> DataFrame:
    """Normalize and parse requests, adding the list position (``place``) and back-reference flag (``points_back``)."""
    text = F.col("text")
    normalized_text = F.rtrim(
        F.regexp_replace(fold_accents(text), f"{WHITE_SPACE}++", " "), F.lit(".!? ")
    )
    parsed_requests = keywords.with_reading(
        requests.withColumn("text", normalized_text)
    )
    return parsed_requests.withColumns(
        {
            "place": cues.extract_list_position(text),
            "points_back": cues.is_back_reference(text),
        }
    )


def _tokenize(normalized_text: Column) -> Column:
    """Return the distinct tokens, excluding stop words.

    'partner Sul', 'parceiroSul' and 'Sul' yield the same token, as do '1' and '01'. Serial numbers (four or more
    digits) keep their leading zeros so they are not mistaken for list positions.
    """
    canonical_text = F.regexp_replace(
        F.regexp_replace(normalized_text, rf"{_PARTNER_PATTERN}(?=[a-z]{{2}})", ""),
        _PARTNER_PATTERN,
        PARTNER_PREFIX,
    )
    unpadded = F.regexp_replace(
        canonical_text, r"(?<![0-9])(?![0-9]{4})0+(?=[0-9])", ""
    )
    return F.array_except(
        F.regexp_extract_all(unpadded, F.lit(_TOKEN_PATTERN), 0),
        F.lit(list(_STOP_WORDS)),
    )
