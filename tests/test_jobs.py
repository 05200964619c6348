"""Test batch job outputs, resource cleanup and failure recovery."""

import logging

import pytest

from aislewise.jobs.load import ReviewLoader
from aislewise.jobs.product_totals import ProductTotals
from aislewise.jobs.study import Study, run_report, run_study
from aislewise.jobs.upsert import ReviewStore
from aislewise.jobs.working_tables import build_voted_table, word_count_trial
from aislewise.sources.named import release
from tests.compare import assert_rows, get_cached_ids, rows_of, list_table_names
from tests.made_up import make_review, table, write_json_lines

# Synthetic record that simulates a line truncated in transit.
TRUNCATED_LINE = '{"reviewerID": "u9", "asin'


@pytest.fixture
def locations(tmp_path):
    write_json_lines(
        tmp_path / "films" / "1.json",
        make_review("u1", "p1", 5, helpful=[9, 12], reviewText="b c d"),
        make_review("u1", "p1", 5, helpful=[9, 12], reviewText="a b"),
        make_review("u2", "p1", 2, helpful=[5, 20], reviewText="one two three four"),
        make_review("u2", "p2", 4, helpful=[0, 0]),
        TRUNCATED_LINE,
        " ",
    )
    write_json_lines(
        tmp_path / "books" / "1.json", make_review("u1", "p3", 5, helpful=[11, 11])
    )
    return {category: str(tmp_path / category) for category in ("films", "books")}


def test_study_writes_outputs_and_cleans_up(spark, locations, tmp_path, caplog):
    tables_before = list_table_names(spark)
    cached_ids_before = get_cached_ids(spark)
    with caplog.at_level(logging.INFO, "aislewise"):
        study = run_study(spark, locations, str(tmp_path / "out"))

    assert list_table_names(spark) == tables_before
    assert not get_cached_ids(spark) - cached_ids_before
    assert {path.name for path in (tmp_path / "out").iterdir()} == set(Study._fields)
    assert (
        "films: 5 rows, 4 after removing repeats, 1 without a vote pair"
        in caplog.messages
    )
    assert_rows(
        study.comparison,
        [
            ("films", 4, 2, 2, 1, 50.0, 3.0, True),
            ("books", 1, 1, 1, 1, 100.0, None, False),
        ],
    )
    assert_rows(study.audit, [("films", 5, 4, 1, 1), ("books", 1, 1, 0, 0)])
    assert study.ratings.count() == 5
    assert_rows(
        study.helpfulness_by_rating,
        [("films", 5.0, 1, 0.75), ("films", 2.0, 1, 0.25), ("books", 5.0, 1, 1.0)],
    )
    assert_rows(study.length_histogram, [("films", 0, 2, 3.0)])
    assert_rows(study.helpfulness_by_length, [("films", 0, "0-200", 2, 0.5)])


def test_study_rejects_non_empty_output_dir_before_reading_input(
    spark, locations, tmp_path
):
    with pytest.raises(FileExistsError):
        run_study(spark, {"films": "no such file"}, str(tmp_path))


def test_single_category_report_omits_undefined_metrics(spark, locations, tmp_path):
    report_df = run_report(spark, {"books": locations["books"]}, str(tmp_path / "out"))
    assert_rows(
        report_df,
        [
            ("books", "review_count", None, 1.0),
            ("books", "reviewer_count", None, 1.0),
            ("books", "missing_votes", None, 0.0),
            ("books", "satisfaction_pct", None, 100.0),
            ("books", "rating_count", 5.0, 1.0),
            ("books", "helpfulness_by_rating", 5.0, 1.0),
        ],
    )


def test_voted_table_keeps_only_final_stage_cached(spark):
    cached_ids_before = get_cached_ids(spark)
    reviews = [
        make_review("u", "p1", helpful=[5, 10]),
        make_review("u", "p2", helpful=[3, 12]),
    ]
    build_voted_table(table(spark, "reviews", reviews), "well_voted")
    assert "helpful" not in spark.table("well_voted").columns
    assert_rows(spark.sql("SELECT asin, helpfulness FROM well_voted"), [("p2", 0.25)])
    assert len(get_cached_ids(spark) - cached_ids_before) == 1
    release(spark, "well_voted")


def test_word_count_trial_drops_temp_tables(spark):
    tables_before = list_table_names(spark)
    cached_ids_before = get_cached_ids(spark)
    reviews = [
        make_review("u", f"p{n}", helpful=[1, 11], reviewText="two words")
        for n in range(5)
    ]
    result_df = word_count_trial(table(spark, "reviews", reviews), per_mille=[0, 1000])
    assert list_table_names(spark) == tables_before
    assert not get_cached_ids(spark) - cached_ids_before
    assert_rows(result_df, [("a", 0, 5, 0, 0), ("a", 1000, 5, 5, 10)])


def test_reload_overwrites_only_that_category_partition(spark, locations, tmp_path):
    loader = ReviewLoader(spark, str(tmp_path / "out"))
    loader.load(locations)
    first_line = (tmp_path / "films" / "1.json").read_text().splitlines()[0]
    assert_rows(
        loader.quarantine.read(),
        [
            ("films", "repeat", first_line),
            ("films", "malformed", TRUNCATED_LINE),
            ("films", "blank", " "),
        ],
    )
    assert list((tmp_path / "out" / "reviews").glob("*/category=books"))

    clean_path = write_json_lines(
        tmp_path / "clean.json", make_review("u5", "p5", 1, helpful=[0, 1])
    )
    new_loader = ReviewLoader(spark, str(tmp_path / "out"))
    new_loader.load({"films": clean_path})
    assert_rows(
        new_loader.summary(), [("films", "loaded", 1, 1.0), ("books", "loaded", 1, 5.0)]
    )


def test_failed_load_leaves_both_tables_unchanged(
    spark, locations, tmp_path, monkeypatch
):
    loader = ReviewLoader(spark, str(tmp_path / "out"))
    loader.load(locations)
    summary_before = rows_of(loader.summary())

    def simulate_crash(*_, **__):
        raise OSError("simulated crash after the reviews were written")

    monkeypatch.setattr(loader.quarantine, "draft", simulate_crash)
    with pytest.raises(OSError, match="simulated"):
        loader.load({"films": locations["books"]})
    assert_rows(ReviewLoader(spark, str(tmp_path / "out")).summary(), summary_before)


@pytest.fixture
def archive(spark):
    return table(
        spark,
        "reviews",
        [
            make_review(
                "u1", "p1", 1, unixReviewTime=100, helpful=[0, 11], reviewText="old"
            ),
            make_review("u2", "p1", 2, unixReviewTime=100),
            make_review("u3", "p2", 3, unixReviewTime=None),
            make_review(None, "p2", 4, unixReviewTime=100),
        ],
    )


FEED_RECORDS = [
    make_review("u1", "p1", 4, delivery_id=2, unixReviewTime=100, helpful=[0, 12]),
    make_review(
        "u1",
        "p1",
        2,
        delivery_id=1,
        unixReviewTime=100,
        reviewText="same second, sent first",
    ),
    make_review("u2", "p1", None, delivery_id=3, unixReviewTime=None),
    make_review("u3", "p2", 5, delivery_id=4, unixReviewTime=None),
    make_review("u4", "p3", None, delivery_id=5, unixReviewTime=50),
    make_review(None, "p2", 1, delivery_id=6, unixReviewTime=200),
]
EXPECTED_MERGED_ROWS = [
    ("u1", 4.0, None, "updated"),
    ("u2", 2.0, None, "kept"),
    ("u3", 5.0, None, "updated"),
    ("u4", None, None, "inserted"),
    (None, 4.0, None, "kept"),
]
EXPECTED_TOTALS = [
    ("a", "p1", 2, 1, 1, 4.0),
    ("a", "p2", 1, 0, 0, 5.0),
    ("a", "p3", 1, 0, 0, None),
]


def test_merge_is_idempotent(spark, archive, tmp_path):
    store = ReviewStore(spark, str(tmp_path))
    feed_df = table(spark, "review_feed", FEED_RECORDS)
    store.create(archive)
    store.merge(feed_df)
    assert_rows(
        store.read().select("reviewerID", "overall", "reviewText", "action"),
        EXPECTED_MERGED_ROWS,
    )
    first_merge_rows = rows_of(store.read().drop("action"))
    store.merge(feed_df)
    assert_rows(store.read().drop("action"), first_merge_rows)
    assert_rows(store.rejected().select("delivery_id"), [(6,)])


def test_failed_merge_preserves_previous_table_version(
    spark, archive, tmp_path, crash_before
):
    store = ReviewStore(spark, str(tmp_path))
    feed_df = table(spark, "review_feed", FEED_RECORDS)
    store.create(archive)
    crash_before("reviews/1")
    with pytest.raises(OSError, match="simulated"):
        store.merge(feed_df)

    store = ReviewStore(spark, str(tmp_path))
    assert_rows(store.read().drop("action"), rows_of(archive.drop("review_id")))
    store.create(archive)
    store.merge(feed_df)
    assert_rows(
        store.read().select("reviewerID", "overall", "reviewText", "action"),
        EXPECTED_MERGED_ROWS,
    )


@pytest.mark.parametrize(
    "batches",
    [(FEED_RECORDS[:1], FEED_RECORDS[1:]), (FEED_RECORDS[1:], FEED_RECORDS[:1])],
)
def test_product_totals_handle_out_of_order_and_replayed_batches(
    spark, archive, tmp_path, batches
):
    totals = ProductTotals(spark, str(tmp_path))
    totals.add_archive(archive)
    assert_rows(totals.read(), [("a", "p1", 2, 1, 0, 1.5), ("a", "p2", 1, 0, 0, 3.0)])
    for batch in [*batches, batches[0]]:
        totals.add_feed(table(spark, "review_feed", batch))
    assert_rows(totals.read(), EXPECTED_TOTALS)


@pytest.mark.parametrize("step", ["ledger/1", "totals/1"])
def test_product_totals_resume_without_double_counting(
    spark, archive, tmp_path, crash_before, step
):
    feed_df = table(spark, "review_feed", FEED_RECORDS)
    ProductTotals(spark, str(tmp_path)).add_archive(archive)
    crash_before(step)
    with pytest.raises(OSError, match="simulated"):
        ProductTotals(spark, str(tmp_path)).add_feed(feed_df)
    resumed_totals = ProductTotals(spark, str(tmp_path))
    resumed_totals.add_feed(feed_df)
    assert_rows(resumed_totals.read(), EXPECTED_TOTALS)
