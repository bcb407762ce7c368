"""Tests for the command-line interface."""

from datetime import datetime
from pathlib import Path

import pytest

from parcelvault.cli import JOBS, build_parser, main
from parcelvault.model.vault import HUB_CUSTOMER
from tests.support import collect_sorted


def test_builds_audits_and_queries_sample_star_schema(spark, tmp_path):
    star_dir, orphans_dir, result_dir = (
        str(tmp_path / name) for name in ("star", "orphans", "answer")
    )
    main(
        [
            "new_sample_star",
            star_dir,
            "--shipments",
            "50",
            "--addresses",
            "9",
            "--customers",
            "4",
        ]
    )
    main(["star_orphan_counts", star_dir, "--output", orphans_dir])
    query = "SELECT count(*) AS n FROM fact_shipments JOIN dim_date ON ship_date_key = date_key"
    main(["sql", query, star_dir, "--output", result_dir])
    assert collect_sorted(spark.read.parquet(orphans_dir)) == [(0,) * 9]
    assert collect_sorted(spark.read.parquet(result_dir)) == [(50,)]


def test_parses_list_and_optional_arguments():
    parse = build_parser().parse_args
    args = parse(
        [
            "customer_point_in_time",
            "in",
            "--snapshots",
            "2026-01-01",
            "2026-02-01T12:00",
        ]
    )
    assert args.snapshots == [datetime(2026, 1, 1), datetime(2026, 2, 1, 12)]
    args = parse(["vault_feed_load", "in", "--target", "out", "--start", "2026-07-01"])
    assert (args.target, args.start, args.end) == ("out", datetime(2026, 7, 1), None)
    assert (
        parse(["stream_hub_shipment", "in", "--interval", "1 minute"]).interval
        == "1 minute"
    )


def test_job_guide_lists_every_job():
    guide = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert [job.__name__ for job in JOBS if f"`{job.__name__}`" not in guide] == []
