"""Corpus operators against brute-force versions on small made-up rows, with odd rows among them."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates, mix
from trialspark.llm import decontamination, line_dedup, overlap
from trialspark.llm.components import connected_components
from trialspark.llm.decontamination import find_contaminated, without_contaminated
from trialspark.llm.license_scan import PHRASES, compile_template, scan_licenses
from trialspark.llm.line_dedup import repeated_lines, without_lines
from trialspark.llm.mixing import mix_sources
from trialspark.llm.ngram_join import ngram_components
from trialspark.llm.sharding import lookup_table, place_on_shards
from trialspark.llm.text import ALPHANUMERIC, hash_words
from trialspark.llm.token_scan import count_tokens
from trialspark.llm.toxicity import score_toxicity, train_toxicity, without_toxic
from trialspark.llm.url_rules import build_cascade, judge_urls
from trialspark.llm.vector_search import nearest_vectors

DOCS = "doc_id long, text string, source string"
#: Nulls, blanks, ties, repeated rows and one very long text; made up for these tests.
ODD = [(900, None, None), (901, "", "a"), (902, " \n\t ", "a"), (903, "one two", "b"), (904, "ONE  two", "b"), (904, "ONE  two", "b"), (905, "w " * 30_000, None)]


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n)]


def _corpus(seed: int = 1, n: int = 60) -> list[tuple]:
    """Random texts, each with edited copies of rising distance."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        base = _words(rng, rng.randint(8, 120))
        for copy in range(4):
            text = list(base)
            for _ in range(copy * len(text) // 40):
                text[rng.randrange(len(text))] = _words(rng, 1)[0]
            rows.append((len(rows), " ".join(text).title() if copy == 1 else " ".join(text), f"s{i % 3}"))
    return rows + ODD


def _roots(nodes, links):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in nodes}


def test_connected_components_follow_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == _roots([*range(41), *range(100, 140)], [x for x in links if x[0] is not None])


def test_shingle_join_equals_all_pairs(spark):
    rows = _corpus()
    sets = {}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    got = ngram_components(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows) and len(links) > 50
    want = _roots(sets, links)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}
    assert ngram_components(spark.createDataFrame([], DOCS)).count() == 0


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    rng = random.Random(12)
    a, b, c, d, e = (" ".join(_words(rng, 40)) for _ in range(5))
    rows = [(1, a, "y"), (1, a, "x"), (1, a, "y"), (2, f"{a} end", "x")]  # repeated rows and a near copy
    rows += [(None, b, "x"), (None, b, "x"), (None, f"{b} end", "x"), (None, c, "x"), (3, c, "x")]  # null ids
    rows += [(4, d, "x"), (5, d, "x"), (5, e, "x"), (None, "", "x"), (None, "", "x"), (6, None, "x"), (6, None, "x")]  # a shared id, no words
    got = [tuple(r) for r in drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "").collect()]
    assert [r for r in got if r[1] in (b, f"{b} end")] in ([(None, b, "x")], [(None, f"{b} end", "x")])
    want = [(1, a, "x"), (3, c, "x"), (4, d, "x"), (5, e, "x"), *rows[-4:]]
    assert sorted(map(str, (r for r in got if not (r[1] or "").startswith(b)))) == sorted(map(str, want))


def test_repeated_lines_keep_the_first_of_alike_lines(spark):
    rng = random.Random(3)
    line = " ".join(_words(rng, 40))
    other = " ".join(_words(rng, 40))
    texts = [f"{line}\n\n{other}", f"{line} end\nshort", f"new {' '.join(_words(rng, 30))}\n{line.upper()}\nshort", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeated_lines(docs)
    assert {r.doc_id: (r.n_lines, r.repeated) for r in found.collect()} == {0: (2, []), 1: (2, [0]), 2: (3, [1, 2]), 3: (0, []), 4: (0, [])}
    assert {r.doc_id: r.text for r in without_lines(docs, found).collect()}[1] == "short"


def test_alike_lines_are_found_among_many_that_share_their_bands(spark):
    rng = random.Random(11)
    common = "".join(rng.choice("abcdefghij ") for _ in range(97))
    lines = []
    for _ in range(300):  # made-up families of two; all lines begin alike, but only those of a family reach the threshold
        family = common + "".join(rng.choice("klmnopqrst0123456789") for _ in range(9))
        lines += [family + "".join(rng.choice("uvwxyz") for _ in range(9)) for _ in range(2)]
    sets = [{line[i : i + 8] for i in range(len(line) - 7)} for line in lines]
    links = [(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    roots = _roots(range(len(lines)), links)
    got = repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).where("size(repeated) > 0")
    assert sorted(r.doc_id for r in got.collect()) == [i for i, root in roots.items() if i != root]
    assert len(set(roots.values())) > 250


def test_toxic_sentences_are_learnt_from_document_labels(spark):
    rng, rows = random.Random(5), []
    for i in range(600):
        sentences = [" ".join(_words(rng, 8)) for _ in range(6)]
        if toxic := i % 4 == 0:
            sentences[rng.randrange(6)] += " " + rng.choice(["zzbad", "zzvile", "zzvilest"])  # made-up insults
        rows.append((i, ". ".join(sentences), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(docs.where("doc_id < 400"))
    held = score_toxicity(docs.where("doc_id >= 400"), model).join(docs, "doc_id").collect()
    assert np.mean([(r.score >= 0.7) == bool(r.toxic) for r in held]) > 0.98
    assert all("zz" in s for r in held for s in r.offending) and any(r.offending for r in held)
    odd = spark.createDataFrame(ODD, DOCS)
    assert all(r.score < 0.7 for r in score_toxicity(odd, model).collect())
    assert without_toxic(odd, model).count() == len(ODD)
    assert score_toxicity(odd, train_toxicity(docs.where("toxic = 0"))).where("score > 0.01 or score is null").count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = F.pmod(F.xxhash64("key"), F.lit(7)) == 0
    cascade = build_cascade(keys.where(listed), keys)
    assert len(cascade.levels) > 2
    assert keys.where(cascade.contains(F.col("key")) != listed).count() == 0


def test_longest_url_rule_decides(spark):
    rules = spark.createDataFrame([("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow")], "rule string, verdict string")
    cases = {
        "http://EXAMPLE.com/en/1?q": ("example.com/en/", "block"),
        "http://www.example.com/en/1": ("www.example.com/en/", "allow"),
        "http://a.b.example.com/en/": ("example.com/en/", "block"),
        "http://badexample.com/en/": ("com/", "allow"),
        "http://example.com": (None, "allow"),
        "no url": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in cases], "url string, rule string")
    assert {r.url: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()} == cases


def test_license_phrases_and_templates(spark):
    texts = ["Released under the MIT\nLicense.", "under the mit license, under the MIT license", "This big work is licensed under the GNU General Public License, version 3.", "mit license under"]
    rows = [(i, t, "a") for i, t in enumerate(texts)] + ODD
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert [got[i].labels for i in range(4)] == ["mit", "mit", "gpl-3", ""]
    for i, text, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [j for p in PHRASES for j in range(len(words)) if words[j : j + len(p.split())] == p.split()]
        assert (got[i].n_words, got[i].n_base) == (len(words), len(places))
        assert (got[i].first_word, got[i].last_word) == ((min(places), max(places)) if places else (None, None))


@pytest.mark.parametrize(
    ("text", "accepted"), [("a b c", True), ("a c", True), ("a b b c", False), ("a x y c", False), ("a b c d", False)]
)
def test_optional_region_may_only_be_left_out_whole(text, accepted):
    automaton = compile_template("x", "a <<beginOptional>>b<<endOptional>> c")
    words = hash_words(text, ALPHANUMERIC).tolist()
    assert (automaton.match(words, 0) == len(words)) is accepted


def test_nearest_vectors_are_exact_on_small_tables_and_mostly_found_on_larger_ones(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(3000, 16))
    rows[10:14] = rows[0]
    table = [(i, r.tolist()) for i, r in enumerate(rows)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0])]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    for limit, least in ((4000, 1.0), (200, 0.9)):
        got = defaultdict(list)
        for r in nearest_vectors(vectors, F.col("vec_id") % 100 == 0, centroids=8, min_candidates=limit).orderBy("query_id", "rank").collect():
            got[r.query_id].append(r.vec_id)
        hits = 0
        for query in range(0, 3000, 100):
            distance = np.sqrt(((rows - rows[query]) ** 2).sum(1))
            distance[query] = np.inf
            hits += len(set(np.lexsort((np.arange(3000), distance))[:10]) & set(got[query]))
        assert hits / 300 >= least and got[0][:4] == [10, 11, 12, 13] and len(got) == 30


def test_shards_take_equal_turns(spark):
    names = [f"s{i}" for i in range(7)]
    table = lookup_table(names, 1009)
    assert max(map(table.count, range(7))) - min(map(table.count, range(7))) <= 1
    fewer = lookup_table(names[:-1], 1009)
    assert np.mean([a == b for a, b in zip(table, fewer) if a < 6]) > 0.8
    got = place_on_shards(spark.createDataFrame([*ODD, (None, "x", "a")], DOCS), names, 1009).collect()
    assert all(r.shard == names[table[r.slot]] for r in got) and len(got) == len(ODD) + 1
    with pytest.raises(ValueError, match="prime"):
        lookup_table(names, 1000)


def test_token_counts_across_blocks(spark, tmp_path):
    rng, want = np.random.default_rng(4), {}
    for name in ("a", "b", "c"):
        tokens = rng.integers(0, 6, 1000).astype("<u2")
        tokens[300:500] = 1
        if name == "b":
            tokens[-1] = 5
        (tmp_path / name).write_bytes(tokens.tobytes())
        ends = [*np.flatnonzero(tokens == 5), *([1000] if tokens[-1] != 5 else [])]
        want[name] = np.diff([-1, *ends]) - 1
    (tmp_path / "empty").write_bytes(b"")
    got = defaultdict(dict)
    for r in count_tokens(spark, str(tmp_path), 5, block_tokens=64).collect():
        got[r.file.rsplit("/", 1)[1]][r.document] = r.n_tokens
    assert {k: [v[i] for i in range(len(v))] for k, v in got.items()} == {k: v.tolist() for k, v in want.items()}


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 20), s) for i, s in enumerate(["a"] * 3000 + ["b"] * 900 + ["c"] * 100 + [None] * 900)]
    got = mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    source = {i: s for i, _, s in rows}
    totals = defaultdict(lambda: [0, 0, 0.0])
    for r in got:
        totals[source[r.doc_id]][0] += r.size
        totals[source[r.doc_id]][1] += r.taken
        totals[source[r.doc_id]][2] = r.target
        assert r.taken <= 3 * r.size
    assert len(got) == len(rows)
    assert abs(sum(t for *_, t in totals.values()) - sum(s for s, *_ in totals.values())) < 1e-3
    assert all(abs(taken - target) <= 20 and target <= 3 * size + 1e-6 for size, taken, target in totals.values())
    assert totals["c"][2] == 3 * totals["c"][0]
    assert sorted(got) == sorted(mix_sources(spark.createDataFrame(rows[::-1], DOCS).repartition(5)).collect())
    assert mix_sources(spark.createDataFrame(ODD, DOCS)).count() == len(ODD)


def test_benchmark_items_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(8)
    items = [(i, f"{' '.join(_words(rng, 25))}. {' '.join(_words(rng, rng.randint(1, 40)))}.") for i in range(30)] + [(40, None), (41, "")]
    rows = [(i, " ".join(_words(rng, 200)), "a") for i in range(60)]
    for i in range(30):
        words = rows[i][1].split()
        at = rng.randrange(len(words))
        rows[i] = (i, " ".join([*words[:at], items[i][1].upper(), *words[at:]]), "a")
    docs, benchmark = spark.createDataFrame(rows + ODD, DOCS), spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_contaminated(docs, benchmark).collect()) == [(i, i) for i in range(30)]
    assert without_contaminated(docs, benchmark).count() == 30 + len(ODD)
    assert find_contaminated(docs, benchmark.where("item_id > 35")).count() == 0


def test_benchmark_matches_do_not_depend_on_the_parts_of_the_index(spark, monkeypatch):
    rng = random.Random(9)
    usual = _words(rng, 60)
    items = [(i, " ".join(rng.choice(usual) if rng.random() < 0.6 else _words(rng, 1)[0] for _ in range(30))) for i in range(80)]
    rows = []
    for i, text in items:  # made-up copies in which about a quarter of the words is replaced
        rows.append((i, " ".join(_words(rng, 1)[0] if rng.random() < 0.25 else word for word in text.split()), "a"))
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame([*items, (90, None)], "item_id long, text string")

    def found():
        return {(r.doc_id, r.item_id): r.score for r in find_contaminated(docs, benchmark, overlap=0.0).collect()}

    whole = found()
    monkeypatch.setattr(decontamination, "MAX_INDEX_ITEMS", 20)
    assert found() == pytest.approx(whole) and 10 < len(whole) < 70


def test_lines_of_windows_files_and_of_texts_that_share_an_id(spark):
    rows = [(1, "kept line\r\nonly here\r\n"), (2, "kept line\nb\ra"), (2, "a"), (None, "a\nkept line"), (2, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_lines(docs)
    got = {(r.doc_id, r.n_lines, tuple(r.repeated)) for r in found.collect()}
    assert got == {(1, 2, ()), (2, 2, (0,)), (2, 1, ()), (None, 2, (0, 1))} and found.count() == 4
    assert sorted((str(r.doc_id), r.text) for r in without_lines(docs, found).collect()) == [
        ("1", "kept line\r\nonly here\r\n"), ("2", "a"), ("2", "a"), ("2", "b\ra"), ("None", "")
    ]


def test_mixing_draws_rows_without_an_id_one_by_one_and_keeps_foreign_columns(spark):
    rows = [(None, f"text number {i} of the mix", "s", i) for i in range(400)] + [(i, "other words here", "t", i) for i in range(400)] + [(7, "x " * 9, "u", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _copies int")
    out = mix(spark, docs, "")
    assert out.columns == docs.columns
    taken = {r.source: r.n for r in out.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    want = {r.source_size: r.target for r in mix_sources(docs).select("source_size", "target").distinct().collect()}
    assert abs(taken["s"] - want[2400]) <= 6 and abs(taken["t"] - want[1200]) <= 3


def test_corpus_operators_on_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    labelled = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert score_toxicity(docs, train_toxicity(labelled)).count() == 0
    for job in (scan_licenses, repeated_lines, ngram_components, mix_sources):
        assert job(docs).count() == 0
    assert place_on_shards(docs.select("doc_id"), ["a", "b"]).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest_vectors(vectors, F.col("vec_id") % 100 == 0).count() == 0


def test_sets_packed_together_equal_sets_packed_alone():
    rng = np.random.default_rng(2)
    sizes = [1, 16, 17, 0, 900, 3]
    begins = np.concatenate([[0], np.cumsum(sizes)])
    hashes = rng.integers(0, 1 << 48, begins[-1], dtype=np.uint64)
    hashes[2:5] = hashes[1]
    counts, grams, bits = overlap.packed_sets(hashes, begins)
    sets = [np.unique(hashes[a:b]) for a, b in zip(begins[:-1], begins[1:])]
    assert counts.to_pylist() == [len(s) for s in sets]
    assert grams.to_pylist() == [overlap.pack(s) for s in sets]
    full = [i for i, s in enumerate(sets) if len(s)]
    assert [bits.to_pylist()[i] for i in full] == [overlap.parity_bitmap(sets[i]) for i in full]


def test_differing_bits_of_bitmaps_of_different_widths():
    rng = np.random.default_rng(3)
    maps = [[overlap.parity_bitmap(rng.integers(0, 1 << 48, n, dtype=np.uint64)) for n in sizes] for sizes in ([5, 40, 300, 7], [6, 9, 20, 500])]
    one, two = (pa.array([b"12345678", *side], pa.binary())[1:] for side in maps)
    want = []
    for a, b in zip(*maps):
        width = min(len(a), len(b)) // 8
        want.append(int(np.bitwise_count(overlap._folded(a, width) ^ overlap._folded(b, width)).sum()))
    assert overlap._differing_bits(one, two).tolist() == want


def test_sets_of_shorter_hashes_take_fewer_bytes():
    hashes = np.sort(np.random.default_rng(4).integers(0, 1 << 40, 50, dtype=np.uint64))
    grams = overlap.packed_sets(hashes, np.array([0, 20, 50]), 40)[1]
    assert [len(g) for g in grams.to_pylist()] == [100, 150]
    assert np.concatenate([overlap.unpack(g, 40) for g in grams.to_pylist()]).tolist() == hashes.tolist()


def test_a_filter_of_nodes_takes_one_bit_per_slot(spark):
    nodes = np.array([0, 1, 9, -5, 1 << 40, 77_777_777_777])
    bits = overlap.node_filter(spark.createDataFrame([(int(n),) for n in nodes], "node long"))
    assert bits.nbytes == overlap.FILTER_BITS // 8
    assert overlap.in_filter(bits, nodes).all() and not overlap.in_filter(bits, nodes + 2).any()


def test_empty_bins_take_over_the_next_filled_one():
    rng = np.random.default_rng(6)
    sizes = [1, 2, 30, 400]
    shingles = rng.integers(0, 1 << 63, sum(sizes), dtype=np.uint64) * np.uint64(2)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    bins = line_dedup.BANDS * line_dedup.BAND_ROWS
    want = []
    for a, b in zip(begins[:-1], begins[1:]):
        least: dict[int, int] = {}
        for h in shingles[a:b].tolist():
            slot = (h >> 32) * bins >> 32
            least[slot] = min(least.get(slot, 1 << 32), h & 0xFFFFFFFF)
        want.append([next(least[(i + k) % bins] for k in range(bins) if (i + k) % bins in least) for i in range(bins)])
    factors = line_dedup.mix(np.arange(1, line_dedup.BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    rows = np.array(want, np.uint64).reshape(len(sizes), line_dedup.BANDS, -1)
    keys = line_dedup.mix((rows * factors).sum(2) + np.arange(line_dedup.BANDS, dtype=np.uint64))
    assert (line_dedup._band_keys(shingles, begins) == keys).all()
