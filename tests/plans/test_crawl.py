"""Tests for link crawling, archive landing and extraction, using synthetic pages and archives."""

import hashlib
import io
import zipfile

from replaylake.dates import DateRange
from replaylake.plans.crawl import links
from replaylake.plans.crawl.archives import (
    land_archives,
    extract_archives,
    unpack_archives,
)
from tests.builders import (
    DAY,
    NEXT_DAY,
    SITE,
    make_crawl_responses,
    make_index_url,
    make_input_df,
    write_inputs,
    make_zip_bytes,
)
from tests.compare import get_physical_plan, query, collect_sorted_rows


def test_extracts_link_from_date_cell_of_each_match_row(spark):
    page = """<table>
        <tr class="group-1 first"><td><a href=/team></a></td><td class="x date-col"><a href=/1>
        <tr class="group-1"><td class=date-col><a href=/second-map>
        <TR CLASS="odd  group-12   firstly"><TD class=date-col><b><a href='/2?a&amp;b'></TR>
        <tr class="group-3 first"><td class=date-col></td><td><a href=/next-cell></a></td></tr>
        <tr class="group-4 first"><td class=date-column><a href=/look-alike>
        <tr class="group-5 first"><td class=date-col><a name=top></a><a href=/second-link>
        <tr class="group-6 first"><td class=date-col><table><tr><td></table><a href=/6></td></tr>
        <tr class="Group-7 first"><td class=date-col><a href=/upper-case>
        <!-- <tr class="group-8 first"><td class=date-col><a href=/comment> -->
        </table>"""
    responses = make_input_df(
        spark, "web_responses", [{"url": make_index_url(), "html": page}]
    )
    matches_df = links.follow_index(links.get_runs(responses), responses)
    assert collect_sorted_rows(matches_df, "pos", "stats_url", "error") == [
        (1, f"{SITE}/1", None),
        (2, f"{SITE}/2?a&b", None),
        (3, None, "no_link"),
        (4, None, "no_link"),
        (5, None, "no_link"),
        (6, f"{SITE}/6", None),
    ]


def test_trace_reports_failed_step_for_each_broken_link(spark):
    crawl = make_crawl_responses(dict.fromkeys("abcdefg", b""))
    newer_responses = [
        {"url": f"{SITE}/stats/b", "status": None},
        {
            "url": f"{SITE}/stats/c",
            "html": '<a class="button match-page-link" href=/match/c>',
        },
        {
            "url": f"{SITE}/match/d",
            "html": '<div class="stream-box" data-demo-link=/demo/d>',
        },
        {"url": f"{SITE}/match/e", "html": '<a class="stream-box">'},
        {"url": f"{SITE}/demo/f", "status": 503, "ds": NEXT_DAY},
    ]
    responses = make_input_df(spark, "web_responses", crawl[:-1] + newer_responses)
    runs = links.get_runs(responses).filter(f"ds = '{DAY}'")
    for few_runs in (False, True):
        trace = links.trace_links(runs, responses, few_runs)
        assert collect_sorted_rows(
            trace, "pos", "error", "failed_step", "failed_url"
        ) == [
            (1, None, None, None),
            (2, "bad_status", "retrieve_match_more_info", f"{SITE}/stats/b"),
            (3, "no_link", "retrieve_match_more_info", f"{SITE}/stats/c"),
            (4, None, None, None),
            (5, "no_link", "retrieve_match_demo_url", f"{SITE}/match/e"),
            (6, "bad_status", "download_demos", f"{SITE}/demo/f"),
            (7, "no_page", "download_demos", f"{SITE}/demo/g"),
        ]


def test_retry_overwrites_only_its_own_match_list_even_when_empty(spark, warehouse):
    initial_crawl = make_crawl_responses({"a": b""}) + make_crawl_responses(
        {"b": b""}, NEXT_DAY
    )
    for crawl in (initial_crawl, make_crawl_responses({})):
        responses = make_input_df(spark, "web_responses", crawl)
        match_lists_df = links.LinkStages(warehouse, responses).match_lists()
    assert collect_sorted_rows(match_lists_df, "ds", "stats_url") == [
        (NEXT_DAY, f"{SITE}/stats/b")
    ]


def test_standalone_stage_reads_only_pages_for_requested_date(
    spark, warehouse, tmp_path
):
    crawl = make_crawl_responses({"a": b""}) + make_crawl_responses(
        {"b": b""}, NEXT_DAY
    )
    data_dir = write_inputs(tmp_path, web_responses=crawl)
    date_range = DateRange.day(NEXT_DAY)
    matches_df = links.list_day_matches(spark, data_dir, warehouse.root, date_range)
    pages_df = links.resolve_match_pages(
        spark, data_dir, warehouse.root, date_range, alone=True
    )
    assert collect_sorted_rows(pages_df, "ds", "match_url") == [
        (NEXT_DAY, f"{SITE}/match/b")
    ]
    assert len(warehouse.table("match_lists").batches()) == 1

    responses = spark.read.parquet(f"{data_dir}/web_responses.parquet")
    latest_responses = links.get_latest_responses(matches_df, "stats_url", responses)
    assert "GreaterThanOrEqual(fetch_id,5)" in get_physical_plan(latest_responses)


def test_keeps_latest_download_per_path_regardless_of_extraction_order(
    spark, warehouse
):
    downloads = [
        {
            "fetch_id": i,
            "url": f"{SITE}/{i}/m1",
            "archive_bytes": make_zip_bytes([("a.dem", str(i))]),
        }
        for i in (2, 3, 1)
    ]
    for batch in (downloads[:2], downloads):
        listing = extract_archives(
            warehouse, make_input_df(spark, "web_responses", batch)
        )
        assert listing.count() == len(batch)
        assert collect_sorted_rows(warehouse.read("unpacked_files"), "content") == [
            (b"3",)
        ]


def test_landing_keeps_last_write_per_path_and_is_idempotent(
    spark, warehouse, tmp_path
):
    other_site_crawl = make_crawl_responses(
        {"7": b"last", "8": b""}, site="https://z.example.org"
    )[:-1]
    crawl = other_site_crawl + make_crawl_responses(
        {"x/7": b"first", "y/7": b"second", "9/": None}
    )
    data_dir = write_inputs(tmp_path, web_responses=crawl)
    for _ in range(2):
        land_archives(spark, data_dir, warehouse.root)

    archives_table = warehouse.table("archives")
    assert collect_sorted_rows(
        archives_table.read(), "archive_path", "n_writes", "content"
    ) == [
        ("/landing/2022-01-05/.rar", 1, b""),
        ("/landing/2022-01-05/7.rar", 3, b"last"),
    ]
    assert archives_table.read(archives_table.batches()[1:]).isEmpty()
    assert collect_sorted_rows(
        warehouse.read("failed_downloads"), "demo_url", "status"
    ) == [("https://z.example.org/demo/8", None)]


def test_quarantines_corrupt_archives_and_extracts_valid_ones_once(spark, warehouse):
    valid_zip = make_zip_bytes(
        [("a.dem", b"old"), ("sub/", b""), ("sub/b.dem", b""), ("a.dem", b"new")]
    )
    # Corrupt the archive by flipping one bit in its last member.
    corrupt_zip = bytearray(
        make_zip_bytes([("fine.dem", b"x"), ("c.dem", bytes(range(200)))])
    )
    corrupt_zip[corrupt_zip.index(b"c.dem") + 50] ^= 1
    downloads = [
        ("1", b"stale"),
        ("1", valid_zip),
        ("2", bytes(corrupt_zip)),
        ("3", make_zip_bytes([])),
    ]
    downloads += [("4", valid_zip[:-30]), ("5", b"")]
    responses = make_input_df(
        spark,
        "web_responses",
        [{"url": f"{SITE}/{name}", "archive_bytes": body} for name, body in downloads],
    )
    for _ in range(2):
        extract_archives(warehouse, responses)

    assert collect_sorted_rows(
        warehouse.read("unpacked_files"), "file_path", "content"
    ) == [
        ("/landing/2022-01-05/1/a.dem", b"new"),
        ("/landing/2022-01-05/1/sub/b.dem", b""),
    ]
    assert collect_sorted_rows(warehouse.read("unreadable_archives"), "fetch_id") == [
        (2,),
        (4,),
        (5,),
    ]


def test_unpack_archives_matches_zipfile_reference(spark, rough_dir):
    expected = set()
    for fetch_id, body in query(
        rough_dir,
        """SELECT max(fetch_id), arg_max(archive_bytes, fetch_id) FROM web_responses
           WHERE status = 200 AND archive_bytes IS NOT NULL GROUP BY ds, url""",
    ):
        try:
            archive = zipfile.ZipFile(io.BytesIO(body))
            expected |= {
                (fetch_id, name, hashlib.sha256(archive.read(name)).hexdigest())
                for name in archive.namelist()
                if not name.endswith("/")
            }
        except zipfile.BadZipFile:
            expected.add((fetch_id, "", None))
    unpacked_df = unpack_archives(spark, rough_dir)
    assert collect_sorted_rows(
        unpacked_df, "fetch_id", "member_name", "sha256"
    ) == sorted(expected)
