"""Duplicate removal, decontamination, packing and archives against brute force."""

import os
import random
import re
import string
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freshtable.llm import decontamination, lines, near_copies, packing, passages, warc

SPACES = " \t\n\x0b\x0c\r"
SMALL = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, _id long, pos int, key string"


def _docs(spark, texts, ids=None):
    # Columns named like ones that the operators make; ids may repeat or be null.
    ids = ids or range(len(texts))
    return spark.createDataFrame([(k, text, 1, 2, "kept") for k, text in zip(ids, texts, strict=True)], SCHEMA)


def _split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_lines_shared_by_many_documents(spark):
    rng = random.Random(1)
    pool = [f"{c} shared line that has well over forty characters {c}" for c in "abcdef"] + ["short", "", "É" * 45]
    texts = ["\n".join(rng.choice(["", " "]) + rng.choice(pool).upper() if rng.random() < .3 else rng.choice(pool)
                       for _ in range(rng.randint(0, 9))) for _ in range(60)] + [None, "", "\n\n"]
    holders = defaultdict(set)
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[line.strip(SPACES).translate(SMALL)].add(k)
    want = {}
    for k, text in enumerate(texts):
        own = (text or "").split("\n")
        keys = [line.strip(SPACES).translate(SMALL) for line in own]
        left = [line for line, key in zip(own, keys, strict=True)
                if len(key) < 40 or len(holders[key]) < 5 or max(holders[key]) == k]
        want[k] = (None if text is None else "\n".join(left), len(own), len(own) - len(left))
    out = lines.drop_repeated_lines(_docs(spark, texts), batches=5)
    assert {row.doc_id: (row.text, row.n_lines, row.n_dropped) for row in out.collect()} == want
    assert out.columns[:5] == ["doc_id", "text", "_id", "pos", "key"]
    assert lines.drop_repeated_lines(_docs(spark, texts).limit(0)).count() == 0


def test_line_stage_leaves_other_columns_alone(spark):
    texts = [f"{'a line that many documents share, word for word'}\nown {k}" for k in range(6)]
    docs = spark.createDataFrame([(k, text, 777, "x", 5) for k, text in enumerate(texts)],
                                 "doc_id long, text string, n_lines int, n_dropped string, n_chars int")
    out = lines.without_repeated_lines(spark, docs, "")
    assert out.dtypes == docs.dtypes
    assert sorted(map(tuple, out.collect())) == [
        (k, text if k == 5 else f"own {k}", 777, "x", len(text) if k == 5 else 5) for k, text in enumerate(texts)]


def test_line_runs_merge_into_levels(spark, run_dir):
    for step in range(7):
        held = lines.LineRuns(spark, f"{run_dir}/runs", runs_per_level=2)      # opened again for each batch
        batch = spark.createDataFrame([(k, k, step) for k in range(step, step + 3)],
                                      "key_a long, key_b long, doc_id long")
        new = held.unseen(batch)
        assert {row.key_a for row in new.collect()} == ({0, 1, 2} if step == 0 else {step + 2})
        held.add(new)
    assert max(map(len, held.levels)) <= 2 and len(held.levels) > 1


def test_passages_of_earlier_documents(spark):
    rng = random.Random(2)
    shared = [[f"w{rng.randint(0, 400)}" for _ in range(45)] for _ in range(4)]
    texts = []
    for _ in range(50):
        words = []
        for _ in range(rng.randint(0, 4)):
            part = rng.choice(shared)
            low = rng.randint(0, 10)
            words += part[low:rng.randint(25, 45)] if rng.random() < 0.6 else [f"u{rng.random()}"] * 3
        texts.append(rng.choice([" ", "\n "]).join(words))
    texts += [None, "", texts[3], "same " * 300, "same " * 200]
    window, first = 20, {}
    for k, text in enumerate(texts):
        words = _split(text)
        for at in range(len(words) - window + 1):
            first.setdefault(tuple(words[at:at + window]), k)
    want = {}
    for k, text in enumerate(texts):
        words = _split(text)
        gone = {at + step for at in range(len(words) - window + 1)
                if first[tuple(words[at:at + window])] < k for step in range(window)}
        want[k] = (" ".join(w for at, w in enumerate(words) if at not in gone), len(words), len(gone))
    for most in (20_000, 3):       # with all runs in trees, and with the common ones split
        out = passages.remove_repeats(_docs(spark, texts), window=window, max_stretches=most)
        assert {row.doc_id: (row.text, row.n_words, row.n_removed) for row in out.collect()} == want
    assert passages.remove_repeats(_docs(spark, texts).limit(0)).count() == 0


def _fingerprint(text):
    words = _split((text or "").translate(SMALL))
    grams = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram.encode(), 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies_link_all_close_fingerprints(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randint(0, 999)}" for _ in range(300)] for _ in range(8)]
    texts = []
    for k in range(80):
        words = list(base[k % 8])
        words[rng.randrange(300)] = "Changed"
        texts.append(" ".join(words))
    texts += [None, "", "one", texts[0].upper()]
    prints = [_fingerprint(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(prints):
            for b, other in enumerate(prints):
                if (one ^ other).bit_count() <= 4:
                    group[a] = min(group[a], group[b])
    out = near_copies.near_copy_groups(_docs(spark, texts)).collect()
    assert {r.doc_id: (r.fp % (1 << 64), r.component_id) for r in out} == dict(enumerate(zip(prints, group, strict=True)))
    docs = _docs(spark, [*texts, "x y", "lonely", texts[0]], [*range(len(texts)), None, 0, 0])
    kept = near_copies.one_of_each_group(spark, docs, "")
    want = [(k, texts[k]) for k in sorted(set(group))] + [(None, "x y"), (0, "lonely")]
    assert sorted(map(str, ((row.doc_id, row.text) for row in kept.collect()))) == sorted(map(str, want))
    assert kept.columns == docs.columns


def test_all_close_fingerprints_are_linked_for_any_distance(spark):
    rng = random.Random(8)
    prints = {0}
    for bits in range(1, 8):     # one changed bit a byte, in every set of bytes
        for at in combinations(range(8), bits):
            prints.add(sum(1 << (8 * k + rng.randrange(8)) for k in at))
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    frame = spark.createDataFrame([(p,) for p in signed], "fp long")
    for most in range(8):
        want = {(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= most}
        found = [tuple(row) for row in near_copies.linked_fingerprints(frame, most).collect()]
        assert set(found) == want and len(found) == len(want)
    for most in (-1, 8):
        with pytest.raises(ValueError):
            near_copies.linked_fingerprints(frame, most)


def test_fingerprint_index_is_not_broadcast(spark, run_dir):
    spark.range(1000).select(F.xxhash64("id").alias("fp")).write.parquet(run_dir)
    links = near_copies.linked_fingerprints(spark.read.parquet(run_dir))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_benchmark_items_found_in_documents(spark):
    rng = random.Random(4)
    items = [" ".join(f"t{rng.randint(0, 5000)}" for _ in range(size)) for size in (15, 30, 60, 3)]
    filler = " ".join(f"f{k}" for k in range(200))
    changed = items[2].split()
    changed[-1] = "other"
    texts = [filler, f"{filler} {items[0].upper()}, {filler}", f"{items[1]}\n{filler}",
             f"{filler} {' '.join(changed)}", " ".join(items[2].split()[:30]), items[3], None, "",
             f"{filler} {items[3]}. {items[3]}", " ".join(items[3].split()[:2])]
    bench = spark.createDataFrame([*enumerate(items), (9, None), (None, "x"), (0, items[0])],
                                  "item_id long, text string")
    found = decontamination.find_leaks(_docs(spark, texts), bench).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(1, 0), (2, 1), (3, 2), (5, 3), (8, 3)}
    assert len(found) == 5 and all((row.similarity == 1) == (row.doc_id != 3) for row in found)
    assert {(row.doc_id, row.first_word, row.words) for row in found if row.item_id == 3} == {(5, 0, 3), (8, 200, 3)}
    assert decontamination.find_leaks(_docs(spark, texts), bench.limit(0)).count() == 0


def _alike(window, item):
    one, other = (Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4)) for words in (window, item))
    shared = sum((one & other).values())
    return shared / (sum(one.values()) + sum(other.values()) - shared)


def test_benchmark_items_equal_a_search_of_every_window():
    rng = random.Random(9)
    items = [[f"t{rng.randint(0, 900)}" for _ in range(size)] for size in (15, 20, 33, 60, 120) for _ in range(3)]
    items += [["again"] * 30, [*"abcabcabcabcabcabcabcabc"]]
    texts = []
    for item in items:
        cut = rng.randint(5, len(item) - 5)
        changed, longer = list(item), list(item)
        changed[rng.randrange(len(item))] = "other"
        longer[cut:cut] = ["put", "in"]
        for words in (item, item[cut:] + item[:cut], changed, longer, item[:-2], item * 2):
            around = [f"f{rng.randint(0, 99)}" for _ in range(rng.choice([0, 50]))]
            texts.append([*around, *words, *around])
    index = decontamination.BenchmarkIndex([*range(len(items))], pa.array([" ".join(item) for item in items]))
    found = index.leaks(pa.array([" ".join(text) for text in texts]))
    moved = 0
    for number, (text, leaks) in enumerate(zip(texts, found, strict=True)):
        best = {k: max(_alike(text[at:at + len(item)], item) for at in range(max(1, len(text) - len(item) + 1)))
                for k, item in enumerate(items)}
        assert {leak["item_id"]: pytest.approx(leak["similarity"]) for leak in leaks} == {
            k: alike for k, alike in best.items() if alike >= 0.8}
        moved += number % 6 == 1 and bool(leaks)
    assert moved > 5


@pytest.mark.parametrize("words", [[f"w{k}" for k in range(20_000)], ["same"] * 20_000])
def test_long_and_repetitive_items_take_little_memory(words):
    index = decontamination.BenchmarkIndex([1], pa.array([" ".join(words)]))
    tracemalloc.start()
    found = index.leaks(pa.array([" ".join([*words[:9000], "x", *words[9000:], *words[:5000]])]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [leak["item_id"] for leak in found[0]] == [1] and most < 100 << 20


def test_benchmark_items_in_scripts_without_blanks():
    items = ["春天的花开在河边的小路上", "水星", "ดอกไม้", "𠀀𠀁"]
    index = decontamination.BenchmarkIndex([*range(4)], pa.array(items))
    texts = ["我们说春天的花开在河边的小路上。", None, "看见水星了", "", "abดอกไม้cd", "x𠀀𠀁", "水 river — 星", items[0]]
    found = [[(leak["item_id"], leak["first_word"], leak["words"]) for leak in leaks]
             for leaks in index.leaks(pa.array(texts))]
    assert found == [[(0, 3, 12)], [], [(1, 2, 2)], [], [(2, 1, 6)], [(3, 1, 2)], [], [(0, 0, 12)]]


def test_hamming_index_returns_everything_in_the_radius():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    queries = prints[:40] ^ (rng.integers(0, 1 << 63, 40, dtype=np.uint64) & rng.integers(0, 1 << 63, 40, dtype=np.uint64))
    want = {(a, b) for a, one in enumerate(queries) for b, other in enumerate(prints)
            if int(one ^ other).bit_count() <= decontamination.RADIUS}
    assert set(decontamination.HammingIndex(prints).within(queries)) == want


def test_packed_sequences_hold_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    plain = Tokenizer.from_file(path)
    rng = random.Random(6)
    texts = ["".join(rng.choice("ab éÑ'<|9.\n") for _ in range(rng.randint(0, 200))) for _ in range(200)]
    texts += [None, "", "it's <|endoftext|> now", "long " * 500]
    rows = packing.pack_documents(_docs(spark, texts), path, capacity=128).collect()
    want = set()
    for k, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        for at in range(0, len(ids), 128):
            part = np.array(ids[at:at + 128], "<u4")
            want.add((k, at // 128, at, len(part), zlib.crc32(part.tobytes())))
    assert {tuple(row)[:5] for row in rows} == want and len(rows) == len(want)
    used = defaultdict(list)
    for row in rows:
        used[row.sequence_id].append((row.offset, row.length))
    for places in used.values():
        ends = np.cumsum([0, *(length for _, length in sorted(places))])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 128
    assert len(used) <= 1.05 * sum(row.length for row in rows) / 128 + 1
    assert packing.pack_documents(_docs(spark, texts).limit(0), path).count() == 0


def test_local_search_empties_bins():
    bins = packing.Bins(np.array([6, 6, 4, 4]), 10)
    assert sorted(map(len, bins.members)) == [2, 2]
    loose = packing.Bins(np.zeros(0, int), 10)       # six bins of one piece, set up by hand
    loose.sizes = [6, 3, 3, 4, 2, 2]
    for item in range(6):
        loose.members.append({item})
        loose.free.append(10 - loose.sizes[item])
        loose._list(item, True)
    loose.improve()
    assert sum(map(bool, loose.members)) == 2


def test_exchanges_need_fewer_bins_than_best_fit():
    rng = np.random.default_rng(0)
    fewer = 0
    for _ in range(60):
        sizes = []
        while len(sizes) < 60:           # pieces cut from whole bins, so that a packing without waste exists
            left = 100
            while left >= 40:
                sizes.append(int(rng.integers(20, min(60, left - 20) + 1)))
                left -= sizes[-1]
            sizes.append(left)
        sizes = np.array(sizes)
        bins = packing.Bins(sizes, 100)
        before = sum(map(bool, bins.members))
        bins.improve()
        after = [sizes[sorted(held)].sum() for held in bins.members if held]
        fewer += before - len(after)
        assert sorted(item for held in bins.members for item in held) == list(range(len(sizes))) and max(after) <= 100
    assert fewer > 0


def test_archives_read_back_after_damage(spark, run_dir):
    rng = random.Random(7)
    pages = [(k, f"http://a/{k}", "".join(rng.choice("abc<é\n") for _ in range(rng.randint(0, 900)))) for k in range(40)]
    pages += [(40, None, pages[3][2]), (41, "u r l", None), (None, "x", "no id")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(warc.warc_records(frame).coalesce(1), f"{run_dir}/archives")
    rows = warc.read_archives(spark, f"{run_dir}/archives").collect()
    assert len(rows) == len(pages) and not any(row.problem for row in rows)
    assert [row.refers_to for row in rows if row.record_type == "revisit"] == (
        ["<urn:page:3>"] if len(pages[3][2].encode()) >= 100 else [])
    data = b"".join(bytes(row.content) for row in spark.read.format("binaryFile").load(f"{run_dir}/archives").collect())
    entries = list(warc.salvage(data))
    offset, length = entries[5][:2]
    # Deliberately corrupted bytes: one member is damaged, and junk lies before all.
    hurt = b"junk" + data[:offset + length // 2] + b"\xff\x00\xff" + data[offset + length // 2 + 3:]
    again = list(warc.salvage(hurt))
    assert sum(len(found) for *_, found in again) == len(pages) - 1
    assert [(at, size) for at, size, problem, _ in again if problem] == [(0, 4), (offset + 4, length)]
    plain = b"".join(warc.read_member(data, at)[0] for at, *_ in entries)
    assert sum(len(found) for *_, found in warc.salvage(plain)) == len(pages)
    # One member with all records, the third of them deliberately corrupted.
    size = [len(warc.read_member(data, at)[0]) for at, *_ in entries]
    low = sum(size[:2])
    whole = warc.gzip_member(plain[:low] + b"X" + plain[low + 1:])
    first, gap = [entry for entry in warc.salvage(whole) if entry[2] or entry[3]]
    assert len(first[3]) == len(pages) - 1
    assert gap[3] == [] and f"bytes {low} to {low + size[2]} of the member" in gap[2]
