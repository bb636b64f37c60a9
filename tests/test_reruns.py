"""Jobs that persist tables must handle duplicate input, reruns and restarts without losing or duplicating data."""

from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from scoreloom.plans import encoding, loading, maintenance
from scoreloom.plans.features_sql import USER_TAG_COUNTS
from scoreloom.plans.maintenance_sql import CHANGED_TAG_COUNTS, CURRENT_CATALOGUE
from scoreloom.sources.schemas import to_ddl, get_table_schema
from scoreloom.sources.stored import BatchTable, StaleStateError, StoredTable
from scoreloom.streaming import replay
from scoreloom.streaming.consumers import IngestionConsumer, LatestRatingsConsumer
from tests import sample_tables
from tests.helpers import assert_same_rows, run_sql
from tests.sample_tables import BASE_TIMESTAMP


@pytest.mark.parametrize(
    "job",
    [
        loading.ingest_rating_csv,
        encoding.extend_dictionaries,
        maintenance.merge_anime_updates,
        maintenance.merge_rating_feed,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    first_result = job(spark, odd_dir, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), first_result)


@pytest.mark.parametrize(
    "job, base",
    [
        (maintenance.merge_anime_updates, "anime"),
        (maintenance.merge_rating_feed, "train_ratings"),
        (replay.stream_user_counts, "test_pairs"),
    ],
    ids=["catalogue", "ratings", "counts"],
)
def test_rerun_is_rejected_when_base_table_changes(spark, tmp_path, job, base):
    tables = sample_tables.make_edge_case_tables()
    output_dir = str(tmp_path / "out")
    job(spark, sample_tables.write_tables(tmp_path, **tables), output_dir)
    with pytest.raises(StaleStateError, match=f"other {base}"):
        job(
            spark,
            sample_tables.write_tables(tmp_path, **{base: tables[base][1:]}),
            output_dir,
        )


def test_invalid_lines_are_quarantined_with_raw_text(spark, odd_dir, tmp_path):
    loading.ingest_rating_csv(spark, odd_dir, str(tmp_path))
    quarantine = (
        BatchTable(spark, f"{tmp_path}/quarantine")
        .read()
        .filter("file_name = 'plain.csv'")
    )
    statuses = dict(quarantine.select("line_text", "status").collect())
    expected = {
        "1,2": "field_count",
        "-1,2,3": "bad_user",
        "1,2.0,3": "bad_title",
        "1,2,10.5": "bad_score",
    }
    assert expected.items() <= statuses.items()
    assert "1,2,7" not in statuses


def test_counts_refresh_incrementally_and_match_full_recount(spark, tmp_path):
    tables = sample_tables.make_edge_case_tables()
    output_dir = str(tmp_path / "out")
    updated_counts_sql = USER_TAG_COUNTS.replace("JOIN anime", "JOIN updated")
    recount_sql = (
        f"WITH updated AS ({CURRENT_CATALOGUE}) SELECT * FROM ({updated_counts_sql})"
    )
    updates = tables["anime_updates"]
    batches = [tables | {"anime_updates": updates[:6]}, {"anime_updates": updates}, {}]
    with patch.object(
        maintenance, "user_tag_counts", wraps=maintenance.user_tag_counts
    ) as full_count_spy:
        for batch in batches:
            data_dir = sample_tables.write_tables(tmp_path, **batch)
            changed_counts = maintenance.refresh_user_genre_counts(
                spark, data_dir, output_dir
            )
            assert_same_rows(changed_counts, run_sql(data_dir, CHANGED_TAG_COUNTS))
            assert_same_rows(
                maintenance.get_genre_counts_table(spark, output_dir).read(),
                run_sql(data_dir, recount_sql),
            )
    assert full_count_spy.call_count == 1
    assert StoredTable(spark, f"{output_dir}/user_genre_counts").versions() == [1, 2, 3]


def write_events(spark, source_dir: str, *events: tuple[int, int | None, int]) -> None:
    """Append (event_id, anime_id, day) events for user 1 to the source directory, using the event ID as the score."""
    rows = [
        (
            i,
            1,
            anime_id,
            i,
            BASE_TIMESTAMP + timedelta(day),
            BASE_TIMESTAMP + timedelta(day),
        )
        for i, anime_id, day in events
    ]
    spark.createDataFrame(rows, to_ddl(get_table_schema("rating_feed"))).coalesce(
        1
    ).write.mode("append").parquet(source_dir)


def test_handles_late_and_duplicate_events_across_restarts(spark, tmp_path):
    source_dir = str(tmp_path / "inbox")
    for events in ([(1, 7, 5)], [(2, 7, 400), (2, 7, 400)], [(1, 7, 5), (3, 7, 0)]):
        write_events(spark, source_dir, *events)
        consumer = LatestRatingsConsumer(spark, str(tmp_path))
        consumer.start(source_dir, state_partitions=2).awaitTermination()
    assert [
        (row.event_id, row.score, row.n_events) for row in consumer.result().collect()
    ] == [(2, 2, 3)]


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path):
    source_dir = str(tmp_path / "inbox")
    consumer = LatestRatingsConsumer(spark, str(tmp_path))
    for event_id in (1, 2, 3):
        write_events(spark, source_dir, (event_id, 7, event_id))
    consumer.start(source_dir, state_partitions=1, max_batch_bytes=1).awaitTermination()
    assert consumer.table.last_batch() == 2 and consumer.result().first().n_events == 3


def test_ingestion_is_exactly_once_after_crash_between_table_writes(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(df, batch_id):
        raise OSError("the application is lost")

    source_dir = str(tmp_path / "inbox")
    catalogue = spark.range(10).toDF("anime_id")
    write_events(spark, source_dir, (1, 7, 0), (2, None, 0))
    crashing = IngestionConsumer(str(tmp_path), catalogue)
    monkeypatch.setattr(crashing.quarantine, "add", simulate_crash)
    with pytest.raises(StreamingQueryException):
        crashing.start(source_dir, state_partitions=2).awaitTermination()
    assert crashing.ratings.exists() and not crashing.quarantine.exists()

    write_events(spark, source_dir, (1, 7, 0), (2, None, 0), (3, 7, 1))
    restarted = IngestionConsumer(str(tmp_path), catalogue)
    restarted.start(source_dir).awaitTermination()
    assert sorted(restarted.result().select("event_id", "status").collect()) == [
        (1, "ok"),
        (2, "no_title"),
        (3, "ok"),
    ]
    date_partitions = {path.name for path in tmp_path.glob("ratings/*/received_on=*")}
    assert date_partitions == {"received_on=2024-03-01", "received_on=2024-03-02"}
