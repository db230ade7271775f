from concurrent.futures import ThreadPoolExecutor

from salesmart.sources.catalog import write_table


def test_overlapping_writes_keep_their_own_rows(spark):
    with ThreadPoolExecutor(4) as pool:
        counts = list(pool.map(lambda n: write_table(spark.range(n), "overlap", "numbers").count(), range(1, 7)))
    assert counts == list(range(1, 7))
