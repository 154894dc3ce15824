"""The corpus operators against plain versions, the tokenizer libraries and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillscope.llm import (
    byte_pairs,
    exact_copies,
    line_cleaning,
    near_copies,
    repeated_passages,
    sharding,
    source_mixing,
    token_counts,
    token_files,
)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_line_cleaning_counts(docs, rows):
    got = {r.document.doc_id: r for r in line_cleaning.clean_lines(docs).collect()}
    for doc_id, text, *_ in rows:
        want = plain.quality(text)
        assert {name: got[doc_id][name] for name in want} == want
        assert (got[doc_id].clean_text is None) == (text is None)
        assert not (got[doc_id].base_failed and got[doc_id].kept)
    menu = next(r[0] for r in rows if (r[1] or "").startswith("menu"))
    assert got[menu].kept and got[menu].n_bad_lines == 1 and "menu" not in got[menu].clean_text


def test_prose_that_mentions_a_boilerplate_phrase_stays(spark):
    # Made-up articles and page furniture.
    article = (
        "The town library opened a reading room on Monday after two years of work. Visitors asked how "
        "their loans are recorded, and the director said that a new privacy policy forbids keeping names "
        "for longer than a month. Children may borrow ten books at once, adults as many as they can carry."
    )
    furniture = "We use cookies to improve your visit. Read our Privacy Policy and Terms of Use.\n"
    texts = [article, furniture + article + "\nAll rights reserved.", furniture * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.document.doc_id: r for r in line_cleaning.clean_lines(docs).collect()}
    assert [got[i].kept for i in range(3)] == [True, True, False]
    assert [got[i].clean_text.strip() for i in range(3)] == [article, article, ""]
    assert [got[i].n_bad_lines for i in range(3)] == [0, 2, 3]


def test_exact_copies(docs, rows):
    want = plain.copies([r[:2] for r in rows])
    got = exact_copies.mark_copies(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want
    assert len(got) == len(rows)


def test_texts_that_share_a_key_are_told_apart(docs, rows, monkeypatch):
    monkeypatch.setattr(exact_copies, "text_key", lambda text: F.length(text).cast("long") % 3)
    got = exact_copies.mark_copies(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == plain.copies([r[:2] for r in rows])


def test_overfull_buckets_split_and_hold_the_whole_index(spark):
    texts = spark.range(500).select("id", F.concat(F.lit("text "), F.col("id") % 300).alias("one_spaced"))
    texts = exact_copies.in_buckets(texts.withColumn("text_key", F.xxhash64("one_spaced")), capacity=20)
    index = exact_copies.index_texts(texts).collect()
    sizes = Counter(r.bucket for r in index)
    assert len(index) == 300 and len(sizes) >= 15 and max(sizes.values()) <= 20
    assert sum(r.group_size for r in index) == 500


def test_directory_splits_only_overfull_buckets():
    directory = exact_copies.build_directory({0: 5, 1: 5, 2: 1, 7: 9}, bits=3, capacity=6)
    assert directory == [0, 1, 2, 2, 4, 4, 4, 4] or directory == [0, 1, 2, 2, 4, 4, 6, 7]


def test_near_copies(docs, rows):
    want = plain.near_classes([r[:2] for r in rows])
    got = near_copies.link_near_copies(docs).collect()
    assert {r.doc_id: r.class_id for r in got} == want
    assert sum(r.kept for r in got) == len(set(want.values()))


def test_signatures_estimate_weighted_similarity():
    shingles = np.arange(1, 101, dtype=np.uint64) * np.uint64(977)
    a, b = np.full(100, 6), np.full(100, 3)
    registers = near_copies.signatures(np.repeat([0, 1], 100), np.tile(shingles, 2), np.concatenate([a, b]), 2)
    assert abs((registers[0] == registers[1]).mean() - 0.5) < 0.15


def test_mix_meets_targets(docs, rows):
    mixed = source_mixing.mix_sources(docs, source_mixing.cycling_weights(docs)).collect()
    size = {r[0]: len(plain.WORD.findall(r[1] or "")) for r in rows}
    assert {r.doc_id: r.size for r in mixed} == size
    total = sum(size.values())
    targets, taken, longest = {}, defaultdict(int), defaultdict(int)
    for r in mixed:
        assert 0 <= r.copies <= 2
        targets[r.source] = r.target
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r.size)
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= longest[source]
    again = source_mixing.mix_sources(docs.repartition(5), source_mixing.cycling_weights(docs)).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in mixed}


def test_shards_are_even_and_gapless(docs, rows):
    got = sharding.shard_documents(docs, n_shards=4).collect()
    assert len(got) == len(rows)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= max(r["size"] for r in got)


def test_rebalancing_moves_few_slots():
    sizes = {slot: 10 + slot % 7 for slot in range(4000)}
    before = sharding.balance_slots(sizes, 10)
    assert sharding.balance_slots(sizes, 10, before) == before
    after = sharding.balance_slots(sizes, 11, before)
    moved = sum(before[s] != after[s] for s in sizes)
    assert moved < 0.15 * len(sizes) and set(after.values()) == set(range(11))


def test_every_slot_has_a_shard_in_each_stored_version(spark, docs, tmp_path):
    path = f"{tmp_path}/slots"
    before = {r.doc_id: r for r in sharding.shard_documents(docs, 4, map_path=path).collect()}
    after = {r.doc_id: r for r in sharding.shard_documents(docs, 5, map_path=path, previous_version=1).collect()}
    maps = [dict(tuple(r) for r in sharding.load_slot_map(spark, path, version).collect()) for version in (1, 2)]
    for slots, n_shards in zip(maps, (4, 5)):
        assert sorted(slots) == list(range(sharding.SLOTS))
        assert min(Counter(slots.values()).values()) > 0 and max(slots.values()) == n_shards - 1
    assert max(Counter(maps[0].values()).values()) < sharding.SLOTS / 3
    for doc_id, row in after.items():
        assert row.shard == maps[1][row.virtual_slot] and before[doc_id].shard == maps[0][row.virtual_slot]
    assert sum(maps[0][slot] != maps[1][slot] for slot in maps[0]) <= len(before)


def test_byte_pairs_equal_the_library_and_round_trip(docs, rows):
    import tiktoken

    content = byte_pairs.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN[4:], mergeable_ranks=ranks, special_tokens={})
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, content), content).collect()
    text = {r[0]: r[1] or "" for r in rows}
    for r in decoded:
        assert np.frombuffer(r.token_ids, dtype="<u4").tolist() == library.encode_ordinary(text[r.doc_id])
        assert bytes(r.decoded).decode() == text[r.doc_id]


def test_token_files_and_counts_equal_the_library(spark, docs, rows, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    want = {r[0]: library.encode(r[1] or "", add_special_tokens=False).ids for r in rows}
    token_files.write_token_files(docs, tokenizer, f"{tmp_path}/ids")
    start = 0
    for r in sorted(token_files.read_token_files(spark, f"{tmp_path}/ids").collect()):
        assert (r.start, np.frombuffer(r.ids, dtype="<u4").tolist()) == (start, want[r.doc_id] + [1])
        start += len(r.ids) // 4
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, tokenizer).collect()}
    assert counts == {doc_id: len(ids) for doc_id, ids in want.items()}


def test_texts_in_all_scripts_are_counted_by_the_transducer(tokenizer, monkeypatch):
    library = token_files.load_tokenizer(tokenizer)[0]
    texts = [
        "Съешь ещё этих мягких булок", "Ξεσκεπάζω την ΨΥΧΟΦΘΌΡΑ βδελυγμία", "نص حكيم له سر قاطع", "天地玄黃 宇宙洪荒。",
        "Tills™ it's 12 o'clock 👍🏽", "e\u0301te\u0301 İΣ ﬁ\u3000a\u00a0b", "",
    ]
    want = [len(library.encode(text, add_special_tokens=False).ids) for text in texts]

    class Splitter:  # cannot encode
        normalizer, pre_tokenizer = library.normalizer, library.pre_tokenizer

    monkeypatch.setattr(token_counts, "load_tokenizer", lambda content: (Splitter, None))
    assert token_counts.count_whole(texts, tokenizer).tolist() == want


def test_counts_stay_the_same_when_the_transducer_starts_afresh(tokenizer, monkeypatch):
    library = token_files.load_tokenizer(tokenizer)[0]
    rng = np.random.default_rng(6)
    texts = ["".join(map(chr, rng.integers(97, 123, 9))) for _ in range(600)]
    monkeypatch.setattr(token_counts, "MOST_STATES", 500)
    counted = [n for i in range(0, 600, 50) for n in token_counts.count_whole(texts[i : i + 50], tokenizer).tolist()]
    assert counted == [len(library.encode(text, add_special_tokens=False).ids) for text in texts]
    assert len(token_counts.transducer(tokenizer).states) < 1500


def test_any_token_is_read_alone():
    ids = np.random.default_rng(3).choice([1, 200, 300, 70_000, 20_000_000], 3000).astype(np.uint32)
    levels = token_files.pack_levels(ids)
    assert [token_files.read_token(levels, i) for i in range(0, 3000, 7)] == ids[::7].tolist()
    assert token_files.read_levels(levels).tolist() == ids.tolist()


def test_repeated_passages(docs, rows):
    want = plain.without_repeats([r[:2] for r in rows])
    for size in (1 << 22, 3000):  # one block, and many
        got = repeated_passages.remove_repeats(docs, block_bytes=size).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept_bytes).hexdigest()) for r in got} == want


def test_pipeline_stages_keep_the_columns(spark, docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.dtypes == docs.select(docs.columns).dtypes and "bucket" in docs.columns
    assert corpus_pipeline.tokenize(spark, docs, "").count() > 0


@pytest.mark.parametrize("from_files", [True, False])
@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_one_row_of_each_text_stays_whatever_its_id(spark, stage, from_files, tmp_path):
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(12)) for name in "abcde")
    rows = [(2, a), (1, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, e), (None, b)]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, _row int, `a.b` string").repartition(3)
    if from_files:
        docs.write.parquet(f"{tmp_path}/docs")
        docs = spark.read.parquet(f"{tmp_path}/docs")
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    got = [tuple(r) for r in found.collect()]
    assert {r[2:] for r in got} == {(7, "x")}
    assert sorted((r[:2] for r in got), key=lambda r: r[1]) == [(1, a), (2, b), (3, c), (None, d), (None, e)]


def test_mixed_corpus_meets_targets_with_null_and_repeated_ids(spark, tmp_path):
    rows = [(None if i % 3 else i % 5, "word " * (i % 17 + 1), "ab"[i % 4 == 0], i) for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, `a.b` int").repartition(3).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    targets = {r.source: r.target for r in source_mixing.mix_sources(docs, source_mixing.cycling_weights(docs)).collect()}
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = defaultdict(int)
    for r in mixed.collect():
        taken[r.source] += len(r.text.split())
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 17
