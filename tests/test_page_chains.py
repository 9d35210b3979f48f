"""Page chains of any length, loops and repeated pages."""

from adrecon.sources import catalog

SCHEMA = "report_id string, request_token string, next_page_token string, items array<string>"


def numbers(spark, pages):
    rows = catalog.page_numbers(spark, files=spark.createDataFrame(pages, SCHEMA)).collect()
    return {(row["listing_id"], row["request_token"], row["next_page_token"]): row["page_no"] for row in rows}


def test_long_chain_loop_and_repeated_first_page(spark):
    last = 5000
    chain = [("long", str(i) if i else None, str(i + 1) if i < last else "", []) for i in range(last + 1)]
    loop = [("loop", None, "a", []), ("loop", "a", "b", []), ("loop", "b", "a", []), ("loop", "z", None, [])]
    twice = [("twice", None, "x", []), ("twice", None, "x", []), ("twice", "x", None, [])]
    got = numbers(spark, chain[::-1] + loop + twice)
    assert all(got["long", request, following] == i for i, (_, request, following, _) in enumerate(chain))
    assert [got["loop", t, n] for t, n in ((None, "a"), ("a", "b"), ("b", "a"), ("z", None))] == [0, 1, 2, None]
    assert [got["twice", None, "x"], got["twice", "x", None]] == [0, 1]
