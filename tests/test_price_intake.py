"""Taking in landed price pages; a page and two broken lines are added for the test."""

from collections import defaultdict

from marquee.operators import competitors
from marquee.plans import jobs, queries as Q
from marquee.sources.tables import read_table


def test_every_landed_page_is_accounted_for(spark, odd, tmp_path):
    landing, store = f"{tmp_path}/landing", jobs.Store(spark, f"{tmp_path}/store")
    pages = read_table(spark, odd, "price_history").unionByName(read_table(spark, odd, "price_pages"))
    pages.repartition(5).write.json(f"{landing}/a")
    broken = ['{"fetch_date":"2025-03-30","page":7,"status":1,"data":[{"cine', "no page"]
    spark.createDataFrame([(line,) for line in broken], "value string").write.text(f"{landing}/b")
    rest = [read_table(spark, odd, n) for n in ("cinemas", "competitors", "merged_sites")]
    got = {r.fetch_date: tuple(r)[1:] for r in jobs.price_feed_intake(spark, f"{landing}/*", *rest, store).collect()}

    pulls = defaultdict(list)
    for r in pages.collect():
        pulls[r.fetch_date].append(r)
    want = {}
    for day, received in pulls.items():
        different = {repr(r): r for r in received}.values()
        valid = [r for r in different if r.status == 1 and r.data is not None]
        rows = [x for r in valid for x in r.data if x is not None]
        want[day] = (len(received), len(received) - len(different), len({r.page for r in different} - {r.page for r in valid}),
                     len(rows), sum(x.price is None for x in rows))
    assert got == want

    failed = store.read("failed_price_pages").collect()
    assert len(failed) == sum(r.status != 1 or r.data is None for r in pages.collect()) + 2
    assert {(str(r.fetch_date), r.unreadable) for r in failed if r.unreadable} == {("2025-03-30", broken[0]), ("None", broken[1])}
    stored, fresh = store.read("competitor_prices"), Q.competitor_prices(spark, odd)
    assert stored.select(*competitors.PRICE_COLUMNS).exceptAll(fresh).isEmpty() and stored.count() == fresh.count()
