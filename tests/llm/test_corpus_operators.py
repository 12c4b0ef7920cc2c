"""The corpus operators against brute-force versions on small, odd rows.

All names, numbers, credentials and texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from twinledger.llm import (
    credentials,
    decontamination,
    exact_dedup,
    html_text,
    mixing,
    pii,
    quality,
    repeated_passages,
    sharding,
    simhash,
)

# Column names that operators might also use for their own columns.
SCHEMA = "doc_id long, text string, source string, n long, name string, text_hash long, hits string"


def _docs(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, sources[i % len(sources)], i, "x", 7, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = ["", None, " ", "one", "a  b", "a b", "a\nb", "same text here", "same text here", "é " * 30, "x" * 40_000]


def test_exact_duplicates_equal_grouping_by_text(spark):
    texts = [*ODD, "q" * 50 + "r", "q" * 50 + "s", "q" * 50 + "r"]
    docs = _docs(spark, texts)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[ \t-\r]+", " ", t or "")].append(i)
    expected = {i: (g[0], len(g), i == g[0], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = exact_dedup.exact_duplicates(docs, block_chars=16).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected and len(got) == len(texts)
    repeated = docs.union(docs)
    assert exact_dedup.exact_duplicates(repeated, block_chars=16).where("kept").count() == len(groups)
    kept = exact_dedup.drop_exact_duplicates(repeated)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(g[0] for g in groups.values()) and kept.columns == docs.columns


def test_blocks_are_named_again_when_digests_clash(spark, monkeypatch):
    strong = exact_dedup.block_digest
    weak = F.struct(F.lit(1).cast("long").alias("a"), F.lit(1).cast("long").alias("b"))
    monkeypatch.setattr(exact_dedup, "block_digest", lambda block, attempt: strong(block, attempt) if attempt else weak)
    got = exact_dedup.exact_duplicates(_docs(spark, ["a", "b", "a"])).collect()
    assert {r.doc_id: r.keep_id for r in got} == {0: 0, 1: 1, 2: 0}


def test_shards_are_balanced_and_few_documents_move(spark):
    docs = _docs(spark, [str(i) for i in range(2_003)])
    placed = {n: {r.doc_id: (r.shard, r.slot) for r in sharding.assign_shards(docs, n).collect()} for n in (8, 9)}
    for n, rows in placed.items():
        sizes = Counter(shard for shard, _ in rows.values())
        assert len(rows) == 2_003 and len(sizes) == n and max(sizes.values()) - min(sizes.values()) <= 1
        assert all(sorted(slot for s, slot in rows.values() if s == shard) == list(range(k)) for shard, k in sizes.items())
    moved = sum(placed[8][i][0] != placed[9][i][0] for i in placed[8])
    assert moved < 0.4 * 2_003
    assert sharding.assign_shards(docs.where("doc_id < 0")).count() == 0
    odd = docs.limit(20).withColumn("doc_id", F.when(F.col("doc_id") > 9, F.col("doc_id")))
    assert sharding.assign_shards(odd.union(odd), 4).groupBy("shard").count().where("count = 10").count() == 4


def test_mixing_stays_within_a_block_of_the_weights(spark):
    weights = {"a": 5.0, "b": 3.0, "c": 1.0, None: 1.0}
    docs = _docs(spark, [""] * 4_000, ("a", "b", "c", None))
    rows = mixing.mix_sources(docs, weights, block_docs=2).collect()
    assert len({r.doc_id for r in rows}) == 4_000
    by_slot = {r.slot: r.source for r in rows}
    lasting = 900  # the heaviest source has 500 blocks, enough for about 1,000 slots
    taken = Counter()
    for slot in range(lasting):
        taken[by_slot[slot]] += 1
        assert all(abs(taken[s] - (slot + 1) * w / 10) < 1 for s, w in weights.items())
    assert mixing.mix_sources(docs.where("doc_id < 0")).count() == 0


def test_long_mixes_do_not_drift_from_the_weights():
    for weights in ([5.0, 3.0, 1.0, 1.0], [0.5, *[0.5 / 19] * 19], [n**0.7 for n in (900, 70, 5, 1)]):
        shares = np.array(weights) / sum(weights)
        units = mixing.whole_units(weights)
        slots = mixing.pfair_slots(units, [int(share * 50_000) + 2 for share in shares])
        for share, taken in zip(shares, slots, strict=True):
            at = np.asarray(taken)
            at = at[at < 50_000]
            count = np.arange(len(at))
            assert np.all(np.abs(count - at * share) < 1 + 1e-4) and np.all(np.abs(count + 1 - (at + 1) * share) < 1 + 1e-4)


def test_a_cycle_of_the_schedule_serves_any_number_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "whole_units", lambda *_: [9, 5, 2])  # a cycle of 16 slots
    docs = _docs(spark, [""] * 900, ("a", "b", None))
    rows = mixing.mix_sources(docs, {"a": 9, "b": 5, None: 2}, block_docs=1).collect()
    slots = {source: sorted(r.slot for r in rows if r.source == source) for source in ("a", "b", None)}
    assert len({r.slot for r in rows}) == 900 and max(slots[None]) // 16 == 149
    for source, weight in (("a", 9), ("b", 5), (None, 2)):
        assert all(-1 < n - slot * weight / 16 < 1 and -1 < n + 1 - (slot + 1) * weight / 16 < 1 for n, slot in enumerate(slots[source]))


def test_weights_of_some_sources_are_shares_of_the_whole():
    sizes = {"a": 10, "b": 1_000, "c": 1_000, None: 5}
    weights = mixing.target_weights(sizes, {"a": 0.5, None: 0, "absent": 9}, 0.7)
    assert weights == {"a": 0.5, None: 0, "b": 0.25, "c": 0.25}
    assert set(mixing.target_weights(sizes, dict.fromkeys(sizes, 0), 0.7).values()) == {1.0}
    assert mixing.target_weights(sizes, {"a": 3, "b": 0}, 0.7) == {"a": 3, "b": 0, "c": 0, None: 0}
    with pytest.raises(ValueError, match="not negative"):
        mixing.target_weights(sizes, {"a": -1}, 0.7)


def test_the_pipeline_keeps_columns_of_any_name(spark, sf001, tmp_dir):
    names = ["score", "slot", "position", "shard", "_label", "_id", "_hash", "row", "block", "place", "root", "text_hash", "at"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names])
    docs = docs.union(docs.limit(3)).union(docs.limit(2).withColumn("text", F.lit(None)).withColumn("source", F.lit(None)))
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{tmp_dir}/{table}.parquet")
    kept = corpus_pipeline.run(spark, tmp_dir)
    assert kept.columns == [*docs.columns, "shard_", "slot_"]
    rows = kept.collect()
    assert 20 < len(rows) < 205 and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)
    assert kept.select("shard_", "slot_").distinct().count() == len(rows)
    # Without any document every stage passes on an empty table.
    docs.where("doc_id < 0").write.parquet(f"{tmp_dir}/none/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{tmp_dir}/none/{table}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_dir}/none").count() == 0


def test_shards_are_read_in_the_mixed_order(spark, monkeypatch):
    monkeypatch.setattr(sharding, "POSITIONS_PER_CELL", 100)
    docs = _docs(spark, [""] * 1_500, ("a", "a", "a", "b", None))
    mixed = sorted(mixing.mix_sources(docs).collect(), key=lambda r: (r.slot, r.place))
    rank = {r.doc_id: k for k, r in enumerate(mixed)}
    placed = corpus_pipeline.assign_shards(spark, corpus_pipeline.mix_sources(spark, docs, ""), "")
    shards = defaultdict(list)
    for r in placed.collect():
        shards[r.shard].append((r.slot, rank[r.doc_id]))
    assert sum(map(len, shards.values())) == 1_500 and set(placed.columns) == {*docs.columns, "shard", "slot"}
    for rows in shards.values():
        slots, ranks = zip(*sorted(rows), strict=True)
        assert list(slots) == list(range(len(rows))) and list(ranks) == sorted(ranks)


def _words(text):
    lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_contamination_equals_a_scan_of_all_windows(spark):
    rng = random.Random(3)
    vocabulary = ["Uno", "dos", "tres", "É", "4"]
    items = [" ".join(rng.choice(vocabulary) for _ in range(n)) for n in (3, 4, 6, 9)] + ["", None, "..."]
    texts = [*ODD, *(", ".join(rng.choice(vocabulary) for _ in range(60)) for _ in range(40)), items[3], f"({items[2]})"]
    docs = _docs(spark, texts)
    bench = spark.createDataFrame([(i + 9, t) for i, t in enumerate(items)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination_report(docs, bench, words=4).collect()}
    shortened = {r.doc_id: r.text for r in decontamination.drop_contaminated(docs, bench, 4, spans_only=True).collect()}
    for i, text in enumerate(texts):
        words, hit, found = _words(text), set(), set()
        for item, t in enumerate(items):
            passage = _words(t)
            size = min(4, len(passage))
            for k in range(len(passage) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == passage[k : k + size]:
                        hit |= set(range(at, at + size))
                        found.add(str(item + 9))
        r = got[i]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(found), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert _words(shortened[i]) == [w for k, w in enumerate(words) if k not in hit]
    clean = decontamination.drop_contaminated(docs, bench, 4)
    assert {r.doc_id for r in clean.collect()} == {i for i, r in got.items() if not r.contaminated}
    shuffled = decontamination.benchmark_hits(docs, bench, 4, broadcast_windows=0)
    assert shuffled.where("size(hits) > 0").count() == sum(r.contaminated for r in got.values())
    assert decontamination.contamination_report(docs, bench.where("item_id < 0")).where("contaminated").count() == 0


def test_a_large_benchmark_is_joined_without_moving_whole_documents(spark):
    docs = _docs(spark, ["some made up words " * 9, ""])
    bench = spark.createDataFrame([(1, "made up words some")], "item_id long, text string")
    hits = decontamination.benchmark_hits(docs, bench, 4, broadcast_windows=0)
    assert {r.id: (r.n_words, len(r.hits), r["items"]) for r in hits.collect()} == {0: (36, 8, ["1"]), 1: (0, 0, [])}
    plans, joined = [hits._jdf.queryExecution().optimizedPlan()], []
    while plans:
        plan = plans.pop()
        below = [plan.children().apply(i) for i in range(plan.children().size())]
        plans += below
        if plan.nodeName() == "Join":
            joined.append({below[0].output().apply(i).name() for i in range(below[0].output().size())})
    assert joined == [{"id", "text_hash", "n", "start", "doc_width", "doc_hash", "here"}]


def test_fingerprint_counts_every_shingle():
    for text in ["", "a", "A b", "One two THREE four one two three", "É é w " * 40]:
        words = "".join(c.lower() if c < "\x80" else c for c in text).split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = [2 * sum(h >> b & 1 for h in hashes) > len(hashes) for b in range(64)] if hashes else [0] * 64
        assert simhash.fingerprint(text) == sum(bool(bit) << b for b, bit in enumerate(bits))


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_components_equal_those_of_all_close_pairs(spark, monkeypatch, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(30)]
    values = [c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(8)] + centres[:5] * 2 + [0, 1, 3]
    marked = spark.createDataFrame([(i, 0, int(np.uint64(v).view(np.int64))) for i, v in enumerate(values)], "id long, text_hash long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: marked)
    root = list(range(len(values)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = simhash.near_duplicates(marked, max_distance=distance).collect()
    assert {r.id: r.component_id for r in got} == {i: find(i) for i in range(len(values))}


def test_near_duplicates_keep_one_of_each_group(spark):
    docs = _docs(spark, ODD)
    kept = simhash.drop_near_duplicates(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 7, 9, 10] and kept.columns == docs.columns
    assert simhash.drop_near_duplicates(docs.where("doc_id < 0")).count() == 0


def test_different_texts_stay_when_ids_are_null_or_repeated(spark):
    texts = ["the first of the made up texts", "quite another story is told here", "and a third one about something else"]
    docs = _docs(spark, texts)
    for shared_id in (None, 7):
        kept = simhash.drop_near_duplicates(docs.withColumn("doc_id", F.lit(shared_id).cast("long")))
        assert sorted(r.text for r in kept.collect()) == sorted(texts)


def test_units_are_dealt_at_least_cost():
    assert simhash.deal_units([[0, 5, 9], [0, 1, 50], [0, 1, 2]], 3) == [0, 1, 2]
    parts = simhash.partition_bits(10, np.eye(64) * 5, 3)
    assert sorted(b for p in parts for b in p) == list(range(64)) and {len(p) for p in parts} == {21, 22}


def test_quality_scores_rank_held_out_documents(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.quality_scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    none = quality.quality_scores(_docs(spark, ODD), labels.where("quality > 1")).collect()
    assert len(none) == len(ODD) and {r.score for r in none} == {0.5}


def test_secrets_equal_plain_patterns_and_copied_examples_are_told_apart(spark):
    shared, own = "0f" * 16, "a1b2c3" * 5
    texts = [*ODD, *[f"token = '{shared}' é" for _ in range(6)], f"é Secret:{own}", "AKIA" + "Z" * 16, "secret=ab api_key: 123456", "https://u:hunter22@h"]
    docs = _docs(spark, texts, ("a", "b", "c"))
    got = {r.doc_id: r for r in credentials.secret_report(docs).collect()}
    assign = re.compile(r"""(?ia:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
    for i, text in enumerate(texts):
        text = text or ""
        spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        joined = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))
        assert got[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
    assert got[11].n_copied == 2 and got[17].n_copied == 0 and got[20].spans == "url:0:19"
    redacted = {r.doc_id: r.text for r in credentials.redact_secrets(docs).collect()}
    assert redacted[17] == "é [SECRET]" and redacted[11] == texts[11] and redacted[1] is None


def test_owners_and_repositories_tell_examples_from_live_values(spark):
    # The values are made up for the test. Three rows: value, owner, repositories that hold it.
    held = [("a1b2c3" * 5, "a", 40), ("d4e5f6" * 5, "ab", 11), ("0718ac" * 5, "ab", 2), ("9b9b1c" * 5, "abc", 1)]
    rows = [(f"{owner}{n}", f"ghp_{value}", owner) for value, owners, count in held for owner in owners for n in range(count)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, name string, text string, source string")
    found = credentials.find_secrets(docs, repository_col="name").join(docs, F.col("id") == F.col("doc_id"))
    live = {r.text[4:] for r in found.collect() if any(s.kind == "prefixed" for s in r.spans)}
    assert live == {held[0][0], held[2][0]}
    assert credentials.secret_report(docs.where("doc_id < 0")).count() == 0
    twice = credentials.secret_report(docs.union(docs))
    assert twice.count() == 2 * len(rows) and twice.distinct().count() == len(rows)


def test_texts_full_of_matches_take_seconds(spark):
    # Invented keys, addresses and numbers.
    text = " ".join(f"token={i:06d} {i:032x}" for i in range(50_000))
    row = credentials.secret_report(_docs(spark, [text])).first()
    assert (row.n_assign, row.n_hex) == (50_000, 50_000)
    places = [(m.start(), 0, m.end()) for m in re.finditer(r"token=[0-9]+", text)] + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]{32}", text)]
    joined = ",".join(f"{('assign', '', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(places))
    assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
    text = " ".join(f"(212) 555-{i % 10_000:04d} and +1 212 555 {i % 10_000:04d} or" for i in range(20_000))
    row = pii.pii_report(_docs(spark, [text, "0" * 5_000 + ".1.2.3", "9" * 5_000 + ".1.2.3"])).orderBy("doc_id").collect()
    assert row[0].n_phone == 20_000 and row[0].spans.count("local_phone") == 20_000
    assert (row[1].spans, row[2].spans) == ("ip:0:5006", "")


def test_urls_with_long_passwords_or_no_user_hold_secrets(spark):
    # The hosts and passwords are made up for the test.
    urls = ["redis://:hunter22@host", f"https://bot:{'tK9-' * 60}@host", f"https://{'u' * 90}:hunter23@host"]
    docs = _docs(spark, urls)
    assert {r.doc_id: r.spans for r in credentials.secret_report(docs).collect()} == {i: f"url:0:{len(u) - 4}" for i, u in enumerate(urls)}
    assert {r.text for r in credentials.redact_secrets(docs).collect()} == {"[SECRET]host"}


def test_personal_data_equals_plain_patterns():
    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(pii.digits_of(m)) <= 19 and pii.passes_luhn(pii.digits_of(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(pii.digits_of(m)) <= 15),
    ]
    assert pii.passes_luhn("4539578763621486") and not pii.passes_luhn("4539578763621487")
    rng = random.Random(2)
    for _ in range(30_000):
        text = "".join(rng.choice("aB1.@+-% ()0927_,\n") for _ in range(rng.randrange(45)))
        expected = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(patterns) for m in re.finditer(p, text) if ok(m[0]))
        assert pii.base_spans(text) == expected, text


def test_votes_decide_on_further_spans(spark):
    texts = [*ODD, *["call (212) 555-0143 now"] * 5, "mail a.b@mail.example.com", "ssn 000-00-0000"]
    rows = {r.doc_id: r.spans for r in pii.pii_report(_docs(spark, texts)).collect()}
    assert rows[11] == "local_phone:5:19" and rows[16] == "email:5:25" and rows[0] == rows[1] == ""
    assert pii.pii_report(_docs(spark, ["x"]).where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("crowded", [repeated_passages.CROWDED, 3])
def test_repeated_passages_equal_a_scan_of_all_windows(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    rng = random.Random(1)
    parts = ["".join(rng.choice("abé \n-") for _ in range(rng.randint(10, 90))) for _ in range(30)]
    parts += ["-" * 120, " " * 70, "z" * 60 + "a", "ab" * 60]
    texts = [*ODD, *("".join(rng.choice(parts) for _ in range(rng.randint(0, 9))) for _ in range(150))]
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        covered, own = bytearray(len(raw)), set()
        for k in range(len(raw) - 49):
            if raw[k : k + 50] in seen:
                covered[k : k + 50] = b"\1" * 50
            own.add(raw[k : k + 50])
        seen |= dict.fromkeys(own)
        kept = bytes(b for b, c in zip(raw, covered, strict=True) if not c)
        runs = len([run for run in bytes(covered).split(b"\0") if run])
        expected[i] = (len(raw), sum(covered), runs, hashlib.sha256(kept).hexdigest())
    docs = _docs(spark, texts)
    assert {r.doc_id: tuple(r)[1:] for r in repeated_passages.repeated_passage_report(docs).collect()} == expected
    assert repeated_passages.drop_repeated_passages(docs).columns == docs.columns


def test_a_passage_that_stands_twice_in_a_document_is_cut_twice(spark):
    rng = random.Random(5)
    line, left, right = ("".join(rng.choice("abcdefgh ") for _ in range(60)) for _ in range(3))
    docs = _docs(spark, [f"{line} made up", f"{left}{line}{right}. {left}{line}{right}"])
    row = repeated_passages.repeated_passage_report(docs).where("doc_id = 1").first()
    assert (row.n_removed, row.n_spans) == (120, 2)


def test_a_bounded_sort_carries_passages_over(spark, monkeypatch):
    line = "made up line that thousands of documents share, word for word"
    monkeypatch.setattr(repeated_passages, "SORT_BYTES", 300)
    docs = _docs(spark, [f"{i} {line} {i}" for i in range(60)])
    assert repeated_passages.repeated_passage_report(docs).where("n_removed >= 60").count() == 59


def test_only_text_that_meets_another_document_is_sorted(monkeypatch):
    rng = random.Random(9)
    line = b"made up line that two documents share, word for word"
    pieces = [bytes(rng.choices(b"abcdefgh ", k=80)) for _ in range(50)]
    pieces[3] += line
    pieces[7] = line + pieces[7]
    sort, lengths = repeated_passages.sorted_suffixes, []
    monkeypatch.setattr(repeated_passages, "sorted_suffixes", lambda text, length: lengths.append(len(text)) or sort(text, length))
    piece, offset = repeated_passages.repeats_in(pieces, np.arange(50), 50)
    assert list(zip(piece, offset, strict=True)) == [(7, k) for k in range(len(line) - 49)]
    assert lengths == [2 * (len(line) + 1)]


def test_a_line_in_ever_new_surroundings_is_dealt_to_many_tasks(spark, monkeypatch):
    rng = random.Random(8)
    line = "made up line that thousands of documents share, word for word"
    around = [["".join(rng.choice("abcdefgh ") for _ in range(60)) for _ in range(2)] for _ in range(60)]
    docs = _docs(spark, [f"{left}{line}{right}" for left, right in around])
    monkeypatch.setattr(repeated_passages, "CROWDED", 10)
    monkeypatch.setattr(repeated_passages, "SORT_BYTES", 300)
    compared = repeated_passages.compared_pieces(docs, 50, "doc_id", "text")
    pieces = repeated_passages.open_pieces(docs, compared, 50, "doc_id", "text")
    assert pieces.groupBy("anchor").agg(F.countDistinct("piece").alias("n")).agg(F.max("n")).first()[0] <= 10
    rows = repeated_passages.repeated_passage_report(docs).collect()
    assert sorted((r.n_removed >= len(line), r.n_spans) for r in rows) == [(False, 0)] + [(True, 1)] * 59


def test_main_text_leaves_out_everything_around_the_article(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header><nav><a>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>Head &amp; line</h1><p>First <b>bold</b> part<br>goes on
      for a while.<p>Ti.</p><form><input>Join</form><section id="comments"><p>Nice!</p></section></article>
      <aside>More</aside><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "Head & line\n\nFirst bold part goes on for a while.\n\nTi."
    plain = "<body><div id=menu><a>A</a> <a>B</a></div><div><h2>Title</h2><p>A long story goes on and on for a while.<p>End.</div>"
    assert html_text.main_text(plain) == "Title\n\nA long story goes on and on for a while.\n\nEnd."
    rows = [(1, "u", None, "t"), (2, "u", "", "t"), (3, "u", "just words", "t"), (4, None, "<p", "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert {r.page_id: r.text for r in html_text.page_texts(pages).collect()} | {4: ""} == {1: "", 2: "", 3: "just words", 4: ""}
    assert html_text.page_texts(pages.where("page_id < 0")).count() == 0


def test_names_alone_do_not_cut_text_out_of_pages():
    long = "This made up sentence stands for a paragraph of an article. " * 4
    page = f"<body><article><p>{long}</p><section id='related-work'><h2>Related work</h2><p>{long}</p></section></article>"
    assert html_text.main_text(page) == f"{long.strip()}\n\nRelated work\n\n{long.strip()}"
    page = f"<body><div class='layout has-sidebar'><article><p>{long}</p></article><div class=sidebar><a>A</a> <a>B</a></div></div>"
    assert html_text.main_text(page) == long.strip()


LONG = "This made up sentence stands for a paragraph that is as long as any other one. " * 4


@pytest.mark.parametrize("article", ["article", "div"])
def test_long_comments_adverts_and_notices_are_left_out(article):
    aside = f"<p>{LONG}</p><p>{LONG}</p>"
    page = f"""<body><div class="cookieBanner">{aside}</div><div id=ad-slot-3><div>{aside}</div></div><{article}><h1>Head</h1><p>{LONG}</p>
      <p class="ad">{LONG}</p><p>Short.</p><p>{LONG}</p><ul class=comment-list><li class=comment>{aside}<li class=comment>{LONG}</ul>
      <section id="comments">{aside}<article class="comment-body">{aside}</article></section></{article}><div class="reader-comments">{aside}</div>"""
    assert html_text.main_text(page) == "\n\n".join(["Head", LONG.strip(), "Short.", LONG.strip()])


def test_pages_built_as_a_form_keep_their_text():
    form = "<form><label>Mail</label><input><p>Leave your address below.</p><button>Send</button></form>"
    for article in ("article", "div"):
        page = f"<body><form id=page><nav><a>A</a></nav><div><{article}><p>{LONG}</p><p>End.</p></{article}></div></form>"
        assert html_text.main_text(page) == f"{LONG.strip()}\n\nEnd."
        page = f"<body><{article}><p>{LONG}</p>{form}<p>End.</p></{article}>"
        assert html_text.main_text(page) == f"{LONG.strip()}\n\nEnd."


def test_links_in_the_text_stay_and_menus_go():
    link = "<a href=x>The full report on the matter</a>"
    page = f"<body><ul><li><a>Home</a><li><a>News</a></ul><div><p>{LONG}</p><p>{link}</p><ul><li>{link}</ul><p>{LONG}</p><p>{link}</p></div>"
    text = "The full report on the matter"
    assert html_text.main_text(page) == "\n\n".join([LONG.strip(), text, text, LONG.strip(), text])
    assert html_text.main_text("<p><a>x</a>") == "x"
    assert html_text.main_text(f"<body><div><p>{LONG}</div><article><p>Brief.</article>") == "Brief."


def test_all_parts_of_an_article_are_kept():
    long = "This made up sentence stands for a paragraph of an article. " * 3
    for tag in ("div", "article"):
        page = f"<body><{tag}>{f'<p>{long}</p>' * 6}</{tag}><{tag}><h2>Part two</h2><p>{long}</p></{tag}>"
        assert html_text.main_text(page) == "\n\n".join([long.strip()] * 6 + ["Part two", long.strip()])
    head = "<header><h1>Title</h1></header>"
    page = f"<body><article>{head}<p>{long}</p></article><article>{head}<p>{long}</p></article>"
    assert html_text.main_text(page) == "\n\n".join(["Title", long.strip()] * 2)
