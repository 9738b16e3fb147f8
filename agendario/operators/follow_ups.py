"""Follow-up requests that depend on earlier turns, such as "show me more" and "next weekend"."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendario.functions.columns import first_matching_label, is_true
from agendario.functions.numbers import indicator
from agendario.functions.text import to_padded_words
from agendario.operators.intents import (
    WEEKEND_DAYS,
    carry_forward_intent,
    resolve_date_range,
)
from agendario.operators.keyed import lookup
from agendario.operators.matching import SEARCH, search_pages
from agendario.operators.rendering import EVENT_COLUMNS, write_replies
from agendario.operators.requests import TURN_ORDER, as_turns, with_outcomes
from agendario.operators.timeline import Timeline
from agendario.session import materialize

# Keywords that select the following weekend or week, and the keyword that requests more results.
NEXT_WORDS = ("proximo", "proxima", "que viene")
MORE_WORD = "mas"

SEARCH_PAGE = ("search_id", "page", *SEARCH)


def resolve_follow_ups(
    requests: DataFrame, earlier_turns: DataFrame | None = None, time_zone: str = "UTC"
) -> DataFrame:
    """Add each classified request's ``kind`` and the search and page it resolves to, if any.

    An unambiguous request is a ``'busqueda'``: page 1 of a search identified by its message ID.
    An ambiguous request for more results with no zone is a ``'mas'`` if the chat's previous turn
    was a search or a ``'mas'``, and resolves to the next page of that search. Any other request
    is a ``'comando'`` or a ``'repregunta'``. ``says_next`` flags requests for the next weekend
    or week.
    """
    padded_text = to_padded_words("text")
    has_next_keyword = padded_text.rlike(f" ({'|'.join(NEXT_WORDS)}) ")
    says_next = F.col("intent_fecha").isin("finde", "semana") & has_next_keyword
    requests = requests.withColumn("says_next", is_true(says_next))
    is_follow_up_candidate = (
        F.col("is_new") & F.col("intent_ambiguo") & F.col("intent_zona").isNull()
    )
    turns = _with_search(as_turns(requests, earlier_turns), time_zone)
    turns = materialize(
        turns.withColumn(
            "more", is_follow_up_candidate & padded_text.contains(f" {MORE_WORD} ")
        )
    )

    # A thread consists of a turn and the consecutive pagination requests that follow it.
    threaded_turns = materialize(
        Timeline.of(turns, ["chat_id"], TURN_ORDER)
        .with_running_sums(thread=indicator(~F.col("more")), asked=indicator("more"))
        .rows
    )
    thread_searches = threaded_turns.filter(F.col("search").isNotNull()).select(
        "chat_id", "thread", "search", F.col("asked").alias("asked_before")
    )
    page = (F.col("search.page") + F.col("asked") - F.col("asked_before")).cast("int")
    page_requests = lookup(
        threaded_turns.filter("more").drop("search"),
        thread_searches,
        ["chat_id", "thread"],
    )
    kind_rules = {
        "comando": F.col("es_comando"),
        "repregunta": F.col("search").isNull(),
        "mas": F.col("more"),
    }
    return (
        page_requests.withColumn("search", F.col("search").withField("page", page))
        .unionByName(
            threaded_turns.filter(F.col("is_new") & ~F.col("more")),
            allowMissingColumns=True,
        )
        .unionByName(requests.filter("es_comando"), allowMissingColumns=True)
        .select(
            *requests.columns,
            first_matching_label(kind_rules, "busqueda").alias("kind"),
            "search.*",
        )
    )


def answer_follow_ups(
    requests: DataFrame,
    catalog: DataFrame,
    earlier_turns: DataFrame | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Resolve each classified request and answer it with the requested page of matching events."""
    resolved = materialize(resolve_follow_ups(requests, earlier_turns, time_zone))
    searches = resolved.filter(F.col("page").isNotNull()).drop("reply")
    replies = write_replies(
        search_pages(searches, catalog, EVENT_COLUMNS, time_zone=time_zone)
    )
    answered_searches = lookup(searches, replies, [*SEARCH, "page"])
    return with_outcomes(answered_searches, resolved.filter(F.col("page").isNull()))


def _with_search(turns: DataFrame, time_zone: str) -> DataFrame:
    """Add a ``search`` struct to each turn.

    New unambiguous turns start a search. Earlier turns keep their resolved search, if any.
    """
    search = F.struct(*SEARCH_PAGE)
    has_search_id = "search_id" in turns.columns
    existing_search = (
        F.when(F.col("search_id").isNotNull(), search) if has_search_id else F.lit(None)
    )

    # Pack says_next into a struct with the date intent so that later turns inherit both.
    date_intent = F.col("intent_fecha")
    date_struct = F.when(
        date_intent.isNotNull(), F.struct(date_intent.alias("period"), "says_next")
    )
    packed_turns = turns.withColumns(
        {"earlier": existing_search, "intent_fecha": date_struct}
    )
    filled_turns = carry_forward_intent(packed_turns, TURN_ORDER).withColumn(
        "intent_fecha", date_intent["period"]
    )

    is_next = F.col("fecha.says_next")
    next_monday = F.col("date_to")
    days_to_start = F.when(
        F.col("fecha.period") == "finde", 7 - WEEKEND_DAYS
    ).otherwise(0)
    start = F.when(is_next, F.date_add(next_monday, days_to_start)).otherwise(
        F.col("date_from")
    )
    end = F.when(is_next, F.date_add(next_monday, 7)).otherwise(F.col("date_to"))
    new_search_columns = {
        "search_id": F.col("message_id"),
        "page": F.lit(1),
        "date_from": start,
        "date_to": end,
    }
    starts_search = F.col("is_new") & ~F.col("intent_ambiguo")
    return (
        resolve_date_range(filled_turns, "fecha.period", "text", "first_ts", time_zone)
        .withColumns(new_search_columns)
        .withColumn("search", F.when(starts_search, search).otherwise(F.col("earlier")))
        .select(*turns.drop(*SEARCH_PAGE).columns, "search")
    )
