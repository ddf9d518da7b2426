"""Mixing, packing, sharding and page text: exact round trips and stated bounds."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendscope.llm import exact_fit, mixing, packing, page_text, sharding
from lendscope.llm.tables import numbered
from lendscope.llm.tokens import token_ids


def test_positions_are_gapless_and_ordered(documents):
    placed, total = numbered(documents.select("source", "doc_id"), [F.col("source").asc_nulls_last(), "doc_id"], "test-order")
    rows = placed.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(total))
    assert [(r.source is None, r.source or "", r.doc_id) for r in rows] == sorted((r.source is None, r.source or "", r.doc_id) for r in rows)


def test_targets_stop_at_three_times_the_size(spark):
    rows = [(i, s, n) for i, (s, n) in enumerate([("a", 90), ("b", 1), ("c", 9), (None, 100), ("d", 0)])]
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()}
    # weights a 1, b 2, c 3, d 1, null 2; b, c and d are full
    assert got == pytest.approx({"a": (200 - 30) / 3, "b": 3, "c": 27, "d": 0, None: (200 - 30) / 3 * 2})


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 20)  # several levels of groups
    rng = np.random.default_rng(1)
    rows = [(i, ("a", "b", "c", None)[min(i % 7, 3)], int(rng.integers(0, 50))) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix(docs).collect()
    assert len(got) == 3000
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 50
        rate = own[0].target / own[0].source_size
        assert {r.copies for r in own if r.size} <= {int(rate), int(rate) + 1}
    assert sorted(got) == sorted(mixing.mix(docs.repartition(7)).collect())


def test_rows_of_one_id_or_none_are_mixed_alone(spark):
    rows = [(1, "a b", "s")] * 4 + [(None, f"c{i} d", "s") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(mixing.repeated_to_mix(docs).collect(), key=str) == sorted(docs.collect(), key=str)


def test_equal_rows_share_what_the_mix_takes(spark):
    rows = [(1, "a b", "s", "x")] * 7 + [(2, "c d e", "t", "y")] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, extra string")
    got = mixing.repeated_to_mix(docs).collect()
    sizes = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    want = {r.doc_id: r.n for r in mixing.mix(sizes).groupBy("doc_id").agg(F.sum("copies").alias("n")).collect()}
    assert abs(want[1] * 2 - 29 / 3) <= 2 and abs(want[2] * 3 - 58 / 3) <= 3
    assert {i: sum(r.doc_id == i for r in got) for i in (1, 2)} == want
    assert set(got) == set(docs.collect())


def test_token_ids_equal_the_vocabulary_files():
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("", " a  b\n\n c", "it's 12 été", "x<|endoftext|> y", "\t \n", "日本 语", " a"):
        assert token_ids(text, folder).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_pieces_rebuild_every_document(documents):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.pack(documents, folder, length=128).toPandas()
    sizes = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (sizes["length"].sum() <= 128).all()
    assert all((g["length"].cumsum() - g["length"] == g["offset"]).all() for _, g in sizes)
    for r in documents.dropDuplicates(["doc_id"]).collect():
        ids = np.append(token_ids(r.text, folder), packing.END_ID).astype("<u4")
        own = pieces[pieces["doc_id"] == r.doc_id].drop_duplicates(["start"]).sort_values("start")
        assert own["length"].sum() == len(ids) == own["doc_tokens"].iloc[0]
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in own.itertuples())


def test_plan_holds_the_demand_near_the_bound():
    rng = np.random.default_rng(3)
    for most in (3, 500):
        widths = np.unique(rng.integers(1, 17, 12))  # narrow enough to fill a sequence
        demand = rng.integers(1, most, len(widths))
        plan = packing.cutting_plan(widths, demand, 64)
        assert (sum(n * p for n, p in plan) == demand).all()
        assert all(p @ widths <= 64 for _, p in plan)
        assert sum(n for n, _ in plan) <= (widths @ demand) / 64 * 1.02 + len(widths)


def test_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    index = sharding.curve_index(grid, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_narrow(documents, tmp_path):
    placed = sharding.hilbert_shards(documents, ["source", "lang"], ["n_chars"], ["doc_id"], 6)
    assert placed.columns == [*documents.columns, "shard", "slot"]
    slots = {}
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sharding.write_shards(placed, str(tmp_path / "shards"))
    assert placed.sparkSession.read.parquet(str(tmp_path / "shards")).count() == documents.count()


def test_empty_tables_are_placed(no_documents):
    assert sharding.hilbert_shards(no_documents, ["source"], ["n_chars"], ["doc_id"], 4).count() == 0
    assert packing.pack(no_documents, os.environ["TOKENIZER_DIR"]).count() == 0
    assert mixing.repeated_to_mix(no_documents).count() == 0
    assert exact_fit.pack_whole(no_documents, os.environ["TOKENIZER_DIR"]).count() == 0


def test_page_text(spark):
    # made-up pages of one site, with text that every page repeats
    page = (
        '<html><head><title>t</title><script>var a="</p>";</script></head><body><div class="top">Our site</div><nav><a>Home</a></nav>'
        "<div><p>Story {0} &amp; more<br>goes   on</p><p>End {0}</p></div><div class='cookie-notice'>Accept {0}</div>"
        "<section><h3>Follow us</h3><p>All rights reserved</p></section><div id=comments><p>Nice {0}</p></div></body></html>"
    )
    rows = [(i, "http://Site.example/a?b", page.format(i)) for i in range(8)]
    rows += [(90, None, None), (91, "x", ""), (92, "http://other.example", "<article><header><h1>A</h1></header>b<b>c</b><aside>no</aside></article><p>out</p>")]
    got = {r.page_id: r for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i].text == f"Story {i} & more goes on\nEnd {i}" for i in range(8))
    assert got[90].text == got[91].text == "" and got[91].n_chars == 0
    assert got[92].text == "A\nbc"


def _page_texts(spark, pages):
    rows = [(i, "http://site.example/", page) for i, page in enumerate(pages)]
    return {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_template_text_within_articles_goes_and_copied_articles_stay(spark):
    # made-up pages of one site; the last six have copies of one article
    page = "<html><body class='has-sidebar'><div class='with-nav'><article><h1>{0}</h1><p>Read our terms</p><p>{1}</p></article></div></body></html>"
    copied = "One</p><p>Two</p><p>Three</p><p>Four"
    got = _page_texts(spark, [page.format(f"Title {i}", f"Story {i}") for i in range(9)] + [page.format("Copied", copied)] * 6)
    assert got == {i: f"Title {i}\nStory {i}" for i in range(9)} | {i: "Copied\nOne\nTwo\nThree\nFour" for i in range(9, 15)}


def test_layouts_of_few_pages_are_templates_and_copied_pages_are_not(spark):
    # made-up pages of one site in five layouts, and copies of one page
    page = "<html><body><div>{0} menu</div><div>{0} notice</div><p>{1}</p><div>{0} footer</div></body></html>"
    stories = [f"Story {i} is longer than what stands around it on the page" for i in range(25)]
    copied = "<html><body><p>One</p><p>Two</p><p>Three</p></body></html>"
    got = _page_texts(spark, [page.format("ABCDE"[i % 5], story) for i, story in enumerate(stories)] + [copied] * 4)
    assert got == dict(enumerate(stories)) | {i: "One\nTwo\nThree" for i in range(25, 29)}


def test_whole_documents_fill_sequences(documents):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = exact_fit.pack_whole(documents, folder, length=128).toPandas()
    sequences = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (sequences["length"].sum() <= 128).all()
    assert all((g["length"].cumsum() - g["length"] == g["offset"]).all() for _, g in sequences)
    assert len(pieces[["doc_id", "piece"]]) == sum(-(-(len(token_ids(r.text, folder)) + 1) // 128) for r in documents.collect())
    for r in documents.dropDuplicates(["doc_id"]).collect():
        ids = np.append(token_ids(r.text, folder), exact_fit.END_ID).astype("<u4")
        own = pieces[pieces["doc_id"] == r.doc_id].drop_duplicates(["piece"]).sort_values("piece")
        assert list(own["piece"]) == list(range(len(own))) and (own["length"][1:] == 128).all()
        assert own["length"].sum() == len(ids) and list(own["start"]) == list(own["length"].cumsum() - own["length"])
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in own.itertuples())


def test_complements_fill_to_the_last_token():
    widths, counts = np.array([10, 20, 30, 34, 50, 60, 70, 90]), np.array([60, 10, 10, 10, 10, 10, 10, 10])
    plan = exact_fit.fitting_plan(widths, counts, 100)
    assert (sum(n * p for n, p in plan) == counts).all() and all(p @ widths <= 100 for _, p in plan)
    assert sum(n for n, _ in plan) == -(-int(widths @ counts) // 100)
    rng = np.random.default_rng(3)
    for most in (2, 1000):
        widths = np.unique(rng.integers(1, 513, 200))
        counts = rng.integers(1, most, len(widths))
        plan = exact_fit.fitting_plan(widths, counts, 512)
        assert (sum(n * p for n, p in plan) == counts).all() and all(p @ widths <= 512 for _, p in plan)
        assert sum(n for n, _ in plan) <= max(widths @ counts / 512, counts[widths > 256].sum()) * 1.1 + 2


def test_long_blanks_and_large_ids_beside_null(spark):
    folder = os.environ["TOKENIZER_DIR"]
    rows = [(2**60 + 1, " " * 1_500_000), (None, "\n" * 1_500_000), (2**60 + 3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = packing.pack(docs, folder).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id for r in got} == {r[0] for r in rows} and sum(r.n for r in got) == sum(len(token_ids(r[1], folder)) + 1 for r in rows)
    assert exact_fit.pack_whole(docs, folder).select("doc_id").distinct().count() == 3


def test_a_page_under_several_urls_keeps_its_text(spark):
    # made-up page without an element for its main text
    page = "<html><body><div class='menu'>Home</div><div><h2>One</h2><p>Two</p></div><div><p>Three</p></div></body></html>"
    rows = [(i, f"http://site.example/?u={i}", page) for i in range(6)] + [(9, "http://site.example/?u=9", page)] * 2
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["One\nTwo\nThree"] * 8
