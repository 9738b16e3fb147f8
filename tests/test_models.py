"""Model tests for held-out accuracy, temporal data leakage and edge case input."""

from __future__ import annotations

import json
import re
from collections import Counter
from itertools import islice
from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from agendario.functions.times import DAY, instant
from agendario.models import (
    categories,
    error_causes,
    forecast,
    page_extractor,
    topics,
    users,
)
from agendario.models.page_extractor import PageExtractor
from agendario.plans import training
from agendario.queries import TRAINING_CUTOFF, models
from agendario.sources.schemas import (
    CATEGORIES,
    ERRORS_LOG,
    EVENTOS,
    EXTRACTOR_OUTPUTS,
    FETCHES,
    QUERIES_LOG,
    SITE_PAGES,
)
from agendario.sources.tables import read_table, read_tables
from tests import brute_force
from tests.samples import make_fetch
from tests.support import (
    assert_same_rows,
    collect_as_map,
    frame,
    collect_dicts,
    read_input_rows,
    collect_tuples,
)


@pytest.fixture(scope="module")
def categorized(large_dir):
    """Return requests with a timestamp and a known category, sorted by timestamp and ID."""
    log = read_input_rows(large_dir, QUERIES_LOG)
    requests = [row for row in log if row["es_comando"] is False and row["ts"]]
    requests.sort(key=lambda row: (row["ts"], row["id"]))
    return [row for row in requests if row["intent_categoria"] in CATEGORIES]


def test_request_classifier_is_accurate_and_saved_model_scores_messages(
    spark, data_dir, tmp_path
):
    held_out = collect_dicts(
        training.train_request_model(spark, data_dir, str(tmp_path), TRAINING_CUTOFF)
    )
    assert mean(row["predicted"] == row["actual"] for row in held_out) >= 0.9
    assert all(0 <= row["confidence"] <= 1 for row in held_out)
    scored_df = training.categorize_messages(spark, data_dir, str(tmp_path))
    assert set(
        collect_tuples(scored_df.filter("lower(text) = 'cine'"), "predicted")
    ) == {("cultura",)}


def test_event_classifier_is_accurate_and_saved_model_reproduces_predictions(
    spark, data_dir, tmp_path
):
    predictions = collect_dicts(
        training.train_event_model(spark, data_dir, str(tmp_path))
    )
    held_out = [row for row in predictions if row["is_new"] and row["given"]]
    assert mean(row["predicted"] == row["given"] for row in held_out) >= 0.8
    assert_same_rows(
        training.categorize_staged_events(spark, data_dir, str(tmp_path)), predictions
    )


def test_classifier_trained_on_empty_data_still_predicts(spark):
    model = categories.train_request_classifier(QUERIES_LOG.empty(spark))
    texts_df = frame(spark, "text string", zip(["", None, "🙂", "zzz"]))
    scored_df = categories.categorize_requests(model, texts_df, "text")
    assert scored_df.dropna(subset="predicted").count() == 4


def test_return_model_meets_auc_threshold(spark, data_dir):
    predictions = collect_tuples(
        models.user_return_model(spark, data_dir), "returned", "return_probability"
    )
    positive_scores, negative_scores = (
        [score for returned, score in predictions if returned == label]
        for label in (True, False)
    )
    assert (
        mean((a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores)
        >= 0.85
    )


def test_return_model_works_in_session_with_observed_metrics(spark, data_dir):
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    scores = set(
        collect_tuples(models.user_return_model(spark, data_dir), "return_probability")
    )
    assert len(scores) > 1 and all(0 <= score <= 1 for (score,) in scores)


def test_top_interest_beats_popularity_baseline(spark, large_dir, categorized):
    ranked_df = models.user_interest_model(spark, large_dir)
    top_interests = collect_as_map(
        ranked_df.filter("interest_rank = 1"), "chat_id", "categoria"
    )
    train_labels = [
        row["intent_categoria"] for row in categorized if row["ts"] < TRAINING_CUTOFF
    ]
    assert collect_tuples(ranked_df.agg(F.count("*"), F.sum("past_requests"))) == [
        (5 * len(top_interests), len(train_labels))
    ]

    held_out = [
        row
        for row in categorized[len(train_labels) :]
        if row["chat_id"] in top_interests
    ]
    next_category = {
        row["chat_id"]: row["intent_categoria"] for row in reversed(held_out)
    }
    ((most_popular, _),) = Counter(train_labels).most_common(1)
    gains = [
        (name == top_interests[chat]) - (name == most_popular)
        for chat, name in next_category.items()
    ]
    assert mean(gains) >= 0.1


def test_forecast_beats_mean_baseline(spark, large_dir, categorized):
    start = TRAINING_CUTOFF.date()
    counts = Counter(
        ((row["ts"].date() - start).days, row["intent_categoria"])
        for row in categorized
    )
    baseline = {
        name: mean(counts[day, name] for day in range(-28, 0)) for name in CATEGORIES
    }
    forecasts = collect_dicts(models.demand_forecast(spark, large_dir))
    assert len(forecasts) == 70
    assert all(
        row["actual"] == counts[(row["dia"] - start).days, row["categoria"]]
        for row in forecasts
    )
    absolute_error = sum(abs(row["forecast"] - row["actual"]) for row in forecasts)
    assert absolute_error <= 0.75 * sum(
        abs(baseline[row["categoria"]] - row["actual"]) for row in forecasts
    )


def test_oldest_days_influence_forecast(spark, data_dir):
    log_df = read_table(spark, data_dir, QUERIES_LOG)
    recent_df = log_df.filter(F.col("ts") >= instant(TRAINING_CUTOFF - 63 * DAY))
    full_df, truncated_df = (
        forecast.forecast_demand(df, TRAINING_CUTOFF.date())
        for df in (log_df, recent_df)
    )
    assert sorted(collect_tuples(full_df)) != sorted(collect_tuples(truncated_df))


@pytest.mark.parametrize(
    "predict",
    [
        lambda log_df: users.predict_returns(log_df, TRAINING_CUTOFF).drop("returned"),
        lambda log_df: users.rank_interests(log_df, TRAINING_CUTOFF),
        lambda log_df: forecast.forecast_demand(log_df, TRAINING_CUTOFF.date()).drop(
            "actual"
        ),
    ],
    ids=["returns", "interests", "forecast"],
)
def test_no_data_leakage_from_rows_after_cutoff(spark, data_dir, predict):
    log_df = read_table(spark, data_dir, QUERIES_LOG)
    assert_same_rows(
        predict(log_df), predict(log_df.filter(F.col("ts") < instant(TRAINING_CUTOFF)))
    )
    cold_start_df = predict(QUERIES_LOG.empty(spark))
    assert cold_start_df.dropna().count() == cold_start_df.count()


@pytest.fixture(scope="module")
def page_model_dir(spark, data_dir, tmp_path_factory):
    """Return an output directory with a page model trained only on fetches before the cutoff."""
    fetches_df, outputs_df = read_tables(spark, data_dir, FETCHES, EXTRACTOR_OUTPUTS)
    output_dir = tmp_path_factory.mktemp("pages")
    train_df = fetches_df.filter(F.col("fetched_at") < instant(TRAINING_CUTOFF))
    PageExtractor.train(train_df, outputs_df).save(
        spark, f"{output_dir}/{training.PAGE_MODEL}"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def model(spark, page_model_dir):
    return PageExtractor.load(spark, f"{page_model_dir}/{training.PAGE_MODEL}")


def test_page_extractor_accuracy_on_held_out_runs(spark, data_dir, model):
    fetches_df = read_table(spark, data_dir, FETCHES)
    is_before_cutoff = F.col("fetched_at") < instant(TRAINING_CUTOFF)
    extracted = {
        (row["fetch_id"], row["link"]): row
        for row in collect_dicts(model.extract(fetches_df.filter(~is_before_cutoff)))
    }

    pages = [
        row for row in read_input_rows(data_dir, FETCHES) if row["fuente_tipo"] != "rss"
    ]
    bodies = {
        row["fetch_id"]: (row["body"] or "").replace("&amp;", "&") for row in pages
    }
    field_matches = []
    for expected in brute_force.raw_events(
        pages, read_input_rows(data_dir, EXTRACTOR_OUTPUTS)
    ):
        on_page = (
            expected["link"] and f'"{expected["link"]}' in bodies[expected["fetch_id"]]
        )
        if on_page and expected["fetched_at"] >= TRAINING_CUTOFF:
            predicted = extracted.get((expected["fetch_id"], expected["link"]), {})
            values = {
                name: brute_force.trim_to_none(expected[name])
                for name in brute_force.EVENT_FIELDS
            }
            field_matches += [
                (name, predicted.get(name) == value)
                for name, value in values.items()
                if value
            ]
    for field in brute_force.EVENT_FIELDS:
        min_accuracy = 0.7 if field == "categoria" else 0.9
        assert (
            mean(is_match for name, is_match in field_matches if name == field)
            >= min_accuracy
        ), field
    assert mean("/e/" in (link or "") for _, link in extracted) >= 0.95

    edge_cases = [
        make_fetch(n, body=body)
        for n, body in enumerate([None, "", "<", "{}", "<nav>shows</nav>"])
    ]
    assert model.extract(frame(spark, FETCHES, edge_cases)).count() == 0


def test_precision_and_recall_on_unseen_layouts(spark, large_dir, page_model_dir):
    titles = {
        row["link"]: row["titulo"].strip()
        for row in read_input_rows(large_dir, EVENTOS)
    }
    expected = {
        (page["page_id"], link, titles[link])
        for page in read_input_rows(large_dir, SITE_PAGES)
        for link in re.findall(
            """["'](http[^"']+)""", (page["body"] or "").replace("&amp;", "&")
        )
        if link in titles
    }
    extracted_df = training.extract_site_pages(spark, large_dir, page_model_dir)
    predicted = collect_tuples(extracted_df, "page_id", "link", "titulo")
    assert len(expected.intersection(predicted)) >= 0.9 * max(
        len(predicted), len(expected)
    )


def test_page_extractor_handles_plain_tables_entities_and_unusual_json_keys(
    spark, model
):
    # These listings are synthetic test data.
    events = [
        (
            f"Ciclo de cine Música {name}",
            f"Sábado {day} de Marzo, 21:00 hs",
            "Sala Córdoba, Centro",
        )
        for day, name in enumerate(["Alfa", "Beta", "Gama", "Delta", "Zeta"], start=2)
    ]
    description = "Proyección seguida de un debate."
    table_rows = "".join(
        f"<tr><td>{'</td><td>'.join([*event, description])}</td></tr>"
        for event in events
    )
    table = f"<table>{table_rows}</table>".replace("ú", "&uacute;").replace(
        "ó", "&#243;"
    )
    json_events = [
        {
            "event-id": n,
            "event-name": title,
            "starts-on": day,
            "price": 9.5,
            "at-venues": [venue],
        }
        for n, (title, day, venue) in enumerate(events)
    ]
    pages = [
        make_fetch(1, body=table),
        make_fetch(2, body=json.dumps({"all-events": json_events})),
    ]
    extracted_df = model.extract(frame(spark, FETCHES, pages)).orderBy(
        "fetch_id", "item_no"
    )
    assert (
        collect_tuples(extracted_df, "titulo", "fecha_original", "ubicacion")
        == events * 2
    )


def test_event_assembly_streams_output_and_handles_pages_spanning_batches():
    # These listings are synthetic test data.
    field_names = ("titulo", "fecha_original", "ubicacion")
    n_pages = 5000
    pages_read = []

    def generate_rows():
        for page in range(n_pages):
            pages_read.append(page)
            yield {"fetch_id": page, "tags": ["p", "/p"] * 3, "field": None}
            for index, name in enumerate(field_names):
                field = {
                    "piece": 2 * index,
                    "text": str(page),
                    "predicted": name,
                    "confidence": 1.0,
                }
                yield {"fetch_id": page, "tags": None, "field": field}

    source = generate_rows()
    batches = map(
        pa.RecordBatch.from_pylist, iter(lambda: list(islice(source, 101)), [])
    )
    event_batches = page_extractor._assemble_events(batches)
    first_batch = next(event_batches)
    assert len(pages_read) < n_pages / 2
    result = pa.Table.from_batches([first_batch, *event_batches]).select(
        ["fetch_id", "item_no", *field_names]
    )
    assert result.to_pylist() == [
        {"fetch_id": page, "item_no": 1, **dict.fromkeys(field_names, str(page))}
        for page in range(n_pages)
    ]


def test_extracts_all_events_from_long_page_in_order(spark, model):
    # These listings are synthetic test data.
    titles = [f"Ciclo de cine Música {name}" for name in ("Alfa", "Beta", "Gama")] * 900
    description = "Proyección seguida de un debate."
    details = ["Sábado 2 de Marzo, 21:00 hs", "Sala Córdoba, Centro", description]
    table_rows = "".join(
        f"<tr><td>{'</td><td>'.join([title, *details])}</td></tr>" for title in titles
    )
    extracted_df = model.extract(
        frame(spark, FETCHES, [make_fetch(1, body=f"<table>{table_rows}</table>")])
    )
    assert sorted(collect_tuples(extracted_df, "item_no", "titulo")) == list(
        enumerate(titles, start=1)
    )


def test_topics_ignore_filler_words_shared_with_categorized_requests(spark):
    # These requests are synthetic test data.
    category_by_phrase = {
        "teatro": "cultura",
        "un recital": "shows",
        "Karaoke": None,
        "juegos de mesa": None,
    }
    rows = [
        {
            "mensaje_raw": template % phrase,
            "intent_categoria": category,
            "intent_ambiguo": not category,
        }
        for phrase, category in category_by_phrase.items()
        for template in (
            "busco %s",
            "%s cerca de Güemes",
            "hay %s?",
            "busco %s, gracias",
        )
    ]
    rows += [
        {"mensaje_raw": text, "intent_ambiguo": True} for text in ("gracias", None)
    ]
    log_rows = [
        row | {"id": str(n), "chat_id": "c", "es_comando": False}
        for n, row in enumerate(rows)
    ]
    topics_df = topics.ambiguous_request_topics(frame(spark, QUERIES_LOG, log_rows))
    request_counts = collect_as_map(topics_df, "topic", "requests")
    assert request_counts == {"karaoke": 4, "juegos mesa": 4, topics.NO_TOPIC: 2}


def test_rare_topic_is_detected_in_large_log_and_small_talk_is_not_demand(spark):
    # These requests are synthetic test data.
    counts = {
        ("teatro hoy", "cultura", "hoy"): 3000,
        ("algo de teatro", "cultura", None): 3000,
        ("hola", None, None): 3000,
        ("algo", None, None): 1000,
        ("teato", None, None): 4,
        ("algo de yoga", None, None): 3,
    }
    columns = ("mensaje_raw", "intent_categoria", "intent_fecha")
    rows = [
        dict(
            zip(columns, request),
            id=str(n),
            es_comando=False,
            intent_ambiguo=not request[1],
        )
        for n, request in enumerate(Counter(counts).elements())
    ]
    topics_df = topics.ambiguous_request_topics(frame(spark, QUERIES_LOG, rows))
    assert collect_tuples(topics_df, "topic", "is_wish", "requests") == [
        ("yoga", True, 3),
        (topics.SMALL_TALK, False, 3000),
        (topics.NO_TOPIC, False, 1000),
        (topics.TYPO, False, 4),
    ]


def test_error_causes_recover_message_templates(spark):
    # These messages and their credentials are synthetic test data.
    templates = [
        "Sin respuesta de {name}.example tras {n} ms",
        "Agenda {name} trajo {n} resultados",
        "Estado {n} en https://{name}.example/?token={name}",
        "Fallo interno\n    en {name} (modulo:{n})\n    en paso{n}",
        "Fallo externo",
        " ",
    ]
    rows = [
        {
            "workflow": template,
            "level": "ERROR",
            "mensaje": template.format(name=name, n=7**n),
        }
        for template in templates
        for n, name in enumerate(["alfa", "beta", "gama", "delta"])
    ]
    errors_df = frame(spark, ERRORS_LOG, [*rows, {"workflow": " "}])
    pairs = set(
        collect_tuples(error_causes.assign_causes(errors_df), "workflow", "cause")
    )
    assert len(pairs) == len({cause for _, cause in pairs}) == len(templates)
    groups = collect_as_map(
        error_causes.error_cause_groups(errors_df), "cause", "errors"
    )
    assert (
        groups["agenda <*> trajo <n> resultados"],
        groups[error_causes.NO_MESSAGE],
    ) == (4, 5)


def test_error_causes_handle_very_long_messages(spark):
    messages = [fragment * 30_000 for fragment in ("ab.", "a1", "palabra ", "1,")]
    errors_df = frame(spark, ERRORS_LOG, [{"mensaje": message} for message in messages])
    assert (
        collect_tuples(error_causes.error_cause_groups(errors_df), "errors")
        == [(1,)] * 4
    )
