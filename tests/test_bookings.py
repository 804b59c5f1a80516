"""Tests for the booking rules and the intent model. All messages are synthetic."""

from pyspark.sql.functions import col

from tertulia.bookings import intent_model, rules
from tertulia.bookings.opening import create_bookings
from tertulia.clock import SNAPSHOT_TIME
from tertulia.model import service
from tertulia.model.entities import MESSAGES
from tertulia.model.star import FACT_BOOKING_EVENTS, FACT_BOOKINGS, FACT_MESSAGES
from tertulia.operators.ids import Origin
from tertulia.sources.snapshot import Snapshot
from tests.helpers import at, frame, collect_rows, stopping_before, write_snapshot

CUTOFF = at("2024-01-10")


def make_message_rows(bodies, created_at=SNAPSHOT_TIME, first_id=1):
    return [
        (n, 1, 2, body, created_at, None, None)
        for n, body in enumerate(bodies, first_id)
    ]


def messages(spark, bodies):
    return MESSAGES.to_star(frame(spark, service.MESSAGES, make_message_rows(bodies)))


def test_keywords_match_substrings_and_phrases_must_match_in_full(spark):
    bodies = ["Facebook", "necesito una sala", "NECESITO HABITACIÓN", "hola"]
    assert collect_rows(
        rules.build_keyword_requests(messages(spark, bodies)), "message_id"
    ) == [(1,), (3,)]


def test_classifiers_differ_on_tour_and_table_precedence(spark):
    ambiguous_df = messages(spark, ["a tour and a table"])
    assert collect_rows(
        rules.classified_requests(ambiguous_df, SNAPSHOT_TIME), "booking_type"
    ) == [("tour",)]
    assert collect_rows(
        rules.detailed_requests(ambiguous_df, SNAPSHOT_TIME), "booking_type"
    ) == [("table",)]


def test_extracts_booking_date_and_time_from_text(spark):
    expected = {
        "sala": None,
        "sala mañana": at("2024-02-01T16:20:05"),
        "sala mañana 2024-02-30 9:15": at("2024-02-01T09:15"),
        "room 2024-02-10 24:00 10:00": at("2024-02-10"),
        "mesa 118:30": at("2024-01-31T18:30"),
    }
    requests_df = rules.detailed_requests(
        messages(spark, expected), at("2024-01-31T16:20:05")
    )
    assert collect_rows(requests_df, "message_id", "booking_date") == list(
        enumerate(expected.values(), 1)
    )


def test_rerun_skips_booked_messages_and_confirmations(spark, warehouse):
    warehouse.overwrite(FACT_MESSAGES, messages(spark, ["reserva", "hola"]))

    def run_booking_job():
        requests_df = rules.classified_requests(
            warehouse.read(FACT_MESSAGES), SNAPSHOT_TIME
        )
        return create_bookings(requests_df, warehouse, SNAPSHOT_TIME, confirm=True)

    booking_ids = [
        booking_id for (booking_id,) in collect_rows(run_booking_job(), "booking_id")
    ]
    assert run_booking_job().isEmpty()
    assert collect_rows(warehouse.read(FACT_BOOKINGS), "message_id") == [(1,), (2,)]
    assert collect_rows(warehouse.read(FACT_BOOKING_EVENTS), "booking_id") == [
        (n,) for n in booking_ids
    ]
    assert collect_rows(
        warehouse.read(FACT_MESSAGES).where("sender_id = 1"), "chat_id", "body"
    ) == [(1, f" Booking #{n} creado exitosamente.") for n in booking_ids]


def test_resolves_id_collisions_for_bookings_events_and_confirmations(spark, warehouse):
    existing_id = 1 ^ Origin.MESSAGE
    audit_fields = {"created_at": CUTOFF, "created_day": CUTOFF.date()}
    seed_rows = {
        FACT_MESSAGES: {"message_id": existing_id, "sender_id": 5, "body": "hola"},
        FACT_BOOKINGS: {"booking_id": existing_id, "message_id": 99},
        FACT_BOOKING_EVENTS: {
            "event_id": existing_id,
            "booking_id": existing_id,
            "event_type": "created",
        },
    }
    for table, row in seed_rows.items():
        warehouse.overwrite(table, frame(spark, table, [row | audit_fields]))
    requests_df = rules.build_keyword_requests(messages(spark, ["reserva"]))

    with stopping_before(FACT_BOOKINGS):
        create_bookings(requests_df, warehouse, SNAPSHOT_TIME, confirm=True)
    created_df = create_bookings(requests_df, warehouse, SNAPSHOT_TIME, confirm=True)

    ((new_id,),) = collect_rows(created_df, "booking_id")
    bookings_df = warehouse.read(FACT_BOOKINGS)
    events_df = warehouse.read(FACT_BOOKING_EVENTS)
    assert collect_rows(bookings_df, "message_id", "booking_id") == [
        (1, new_id),
        (99, existing_id),
    ]
    assert collect_rows(events_df, "booking_id") == [(existing_id,), (new_id,)]
    assert collect_rows(warehouse.read(FACT_MESSAGES), "sender_id", "body") == [
        (1, f" Booking #{new_id} creado exitosamente."),
        (5, "hola"),
    ]
    assert all(
        len(set(collect_rows(warehouse.read(table), *table.key))) == 2
        for table in seed_rows
    )


def test_model_meets_holdout_auc_threshold_and_can_be_reloaded(
    spark, sample_folder, tmp_path
):
    star = Snapshot(spark, sample_folder).star()
    model_path = str(tmp_path / "model")
    scored_df = intent_model.train_and_score(star, CUTOFF, model_path)

    scored_pdf = scored_df.toPandas()
    n_booked = scored_pdf["booked"].sum()
    u_statistic = (
        scored_pdf["score"].rank()[scored_pdf["booked"]].sum()
        - n_booked * (n_booked + 1) / 2
    )
    assert u_statistic / n_booked / (len(scored_pdf) - n_booked) >= 0.9
    assert scored_pdf["score"].between(0, 1).all()
    assert (scored_pdf["predicted"] == (scored_pdf["score"] >= 0.5)).all()

    model = intent_model.load_model(model_path)
    rescored_df = intent_model.score(star.messages(col("created_at") >= CUTOFF), model)
    assert collect_rows(rescored_df, "message_id", "score") == collect_rows(
        scored_df, "message_id", "score"
    )
    bodies = ["reserva la sala", "RESERVA LA SALA", ""]
    lowercase_row, uppercase_row, empty_body_row = collect_rows(
        intent_model.score(messages(spark, bodies), model), "message_id", "score"
    )
    assert lowercase_row[1] == uppercase_row[1] > empty_body_row[1]


def test_holdout_labels_do_not_leak_and_single_class_scores_are_constant(
    spark, tmp_path
):
    tables = {
        service.MESSAGES: make_message_rows(["sala", "hola"], at("2024-01-01"))
        + make_message_rows(["sala", "hola", ""], CUTOFF, first_id=3),
        service.BOOKINGS: [{"id": 1, "chat_id": 1, "user_id": 2, "message_id": 3}],
    }
    star = Snapshot(spark, write_snapshot(tmp_path / "snapshot", tables)).star()
    scored_df = intent_model.train_and_score(star, CUTOFF, str(tmp_path / "model"))
    assert collect_rows(scored_df, "message_id", "booked", "score") == [
        (3, True, 0.5),
        (4, False, 0.5),
        (5, False, 0.5),
    ]
