"""The operators on texts against brute force, on small texts made up for the tests."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from motifwalk.llm import exact_dedup, jaccard_join, license_scan, mixing, packing, quality, substring_dedup, suffix_dedup
from motifwalk.llm import textbytes as tb

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, _text string, _id int"


def made_texts():
    """Random texts over few letters with copies, near copies, nulls, empty, blank, accented and long ones."""
    rng = random.Random(5)
    texts = [None, None, "", "", " \n\t ", "one", "One", "été " * 3, "a b " * 3000]
    for _ in range(25):
        base = [rng.choice("abcdefghijklmnop") for _ in range(rng.choice([2, 5, 9, 13, 17, 40, 90]))]
        for _ in range(rng.choice([1, 2, 7])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2])):
                words[rng.randrange(len(words))] = rng.choice("abcXYZ")
            texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i, t, f"s{i % 4}" if i % 5 else None, "other", i) for i, t in enumerate(made_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def covered(items, length, times):
    gone = [False] * len(items)
    for i in range(len(items) - length + 1):
        if times[tuple(items[i : i + length])] > 1:
            gone[i : i + length] = [True] * length
    return gone


def windows(sequences, length):
    return Counter(tuple(s[i : i + length]) for s in sequences for i in range(len(s) - length + 1))


@pytest.mark.parametrize("length", [1, 4, 35])
def test_passages(docs, rows, length):
    words = {r[0]: WORDS.findall(r[1] or "") for r in rows}
    times = windows(words.values(), length)
    got = substring_dedup.remove_repeated_passages(docs, window=length).collect()
    assert len(got) == len(rows)
    for r in got:
        gone = covered(words[r.doc_id], length, times)
        assert (r.n_words, r.n_removed) == (len(gone), sum(gone))
        assert r.kept_text == " ".join(w for w, g in zip(words[r.doc_id], gone) if not g)
        assert [i for a, b in r.removed for i in range(a, b)] == [i for i, g in enumerate(gone) if g]


@pytest.mark.parametrize("length", [1, 7, 30, 400])
def test_strings(docs, rows, length):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    times = windows(texts.values(), length)
    for r in suffix_dedup.remove_repeated_strings(docs, length=length).collect():
        gone = covered(texts[r.doc_id], length, times)
        assert (r.n_bytes, r.n_removed) == (len(gone), sum(gone))
        assert bytes(r.kept) == bytes(b for b, g in zip(texts[r.doc_id], gone) if not g)
        assert [i for a, b in r.removed for i in range(a, b)] == [i for i, g in enumerate(gone) if g]


def test_difference_covers():
    for period, members in suffix_dedup.COVERS.items():
        assert {(a - b) % period for a in members for b in members} == set(range(period))


def test_exact_copies(spark, docs, rows):
    odd = docs.unionByName(spark.createDataFrame([(None, "one", None, "", 0), (5, "one", "x", "", 1), (None, "alone", None, "", 0)], SCHEMA))
    texts = [(r.doc_id, r.text or "") for r in odd.collect()]
    groups = defaultdict(list)
    for i, t in texts:
        groups[t].append(i)
    got = exact_dedup.copy_groups(odd).collect()
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = Counter((i, best[t], len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter({hashlib.sha256(t.encode()).hexdigest(): 1 for t in groups})
    kept = exact_dedup.drop_copies(odd)
    assert kept.columns == odd.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(best[t], t) for t in groups} and kept.count() == len(groups)


def similar_groups(rows, words, percent):
    sets, root = [], list(range(len(rows)))
    for r in rows:
        found = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())

    def top(i):
        return i if root[i] == i else top(root[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[max(top(i), top(j))] = min(top(i), top(j))
    return {(r[0], len(s), rows[top(i)][0]) for i, (r, s) in enumerate(zip(rows, sets))}


@pytest.mark.parametrize("words, percent, block", [(4, 85, 10**6), (1, 60, 10**6), (2, 80, 40)])
def test_similar_documents(docs, rows, words, percent, block):
    got = jaccard_join.link_similar(docs, words=words, percent=percent, block=block).collect()
    assert {tuple(r) for r in got} == similar_groups(rows, words, percent)


def test_large_groups_are_compared_by_sketches_first():
    """Thousands of made-up sets with a common third, only neighbours of which are similar: comparing them whole takes a minute."""
    rng, common = np.random.default_rng(3), np.arange(100)
    own = [np.concatenate([common, rng.integers(1000, 1 << 62, 200)]) for _ in range(4000)]
    sets = [np.unique(tb.mix(np.append(s, last).astype(np.uint64))).view(np.int64) for s in own for last in (500, 501)]
    names = [b"%05d" % i for i in range(len(sets))]
    group = pa.table({"_set": names, "n": [len(s) for s in sets], "rare": pa.array(sets, pa.list_(pa.int64()))})
    started = time.process_time()
    found = jaccard_join.links_within(group, 85)
    assert time.process_time() - started < 15
    assert found["b"].to_pylist() == [names[i - i % 2] for i in range(len(sets))]


def test_dropping_similar_documents(docs, rows):
    kept = jaccard_join.drop_similar(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {component for _, _, component in similar_groups(rows, 5, 80)}


def test_mix(docs, rows):
    got = mixing.mix_words(docs).collect()
    assert set(got) == set(mixing.mix_words(docs.repartition(5)).collect())
    sizes = {r[0]: len(WORDS.findall(r[1] or "")) for r in rows}
    by = defaultdict(list)
    for r in got:
        assert r["size"] == sizes[r.doc_id] and 0 <= r.taken <= 2 * r["size"]
        by[r.source].append(r)
    order = sorted(by, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total = {s: sum(r["size"] for r in by[s]) for s in by}
    target, left = {}, set(by)
    while left:
        level = (1.5 * sum(total.values()) - sum(target.values())) / sum(weights[s] for s in left)
        full = {s for s in left if level * weights[s] > 2 * total[s]}
        target |= {s: 2 * total[s] if full else level * weights[s] for s in full or left}
        left -= full or left
    for s, found in by.items():
        assert found[0].target == pytest.approx(target[s])
        assert abs(sum(r.taken for r in found) - target[s]) <= 0.5


def test_tokens_match_the_tokenizer():
    from tokenizers import Tokenizer

    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    exact, fast = Tokenizer.from_str(definition), packing.encoder(definition)
    for text in [t or "" for t in made_texts()] + ["x<|endoftext|>y", "I'LL we'll\r\n　 ½ १२ \x85", "\U0001f600 é  "]:
        assert fast(text).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_packing(docs, rows):
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        encode = packing.encoder(file.read())
    ids = {r[0]: np.append(encode(r[1] or ""), 0).astype("<u4") for r in rows}
    got = packing.pack(docs, packing.default_tokenizer(), length=64).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in got:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length])
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for places in (*sequences.values(), *([p[1:] for p in sorted(own)] for own in pieces.values())):
        ends = np.cumsum([0, *[n for _, n in sorted(places)]])
        assert [a for a, _ in sorted(places)] == ends[:-1].tolist()
    assert all(sum(n for _, n in places) <= 64 for places in sequences.values())
    assert {i: sum(n for *_, n in own) for i, own in pieces.items()} == {i: len(x) for i, x in ids.items()}
    assert all(n == 64 for own in pieces.values() for k, _, n in own if k)
    assert len(sequences) <= 1.02 * sum(map(len, ids.values())) / 64 + 1


def test_fullest_combination():
    rng = random.Random(2)
    for _ in range(60):
        sizes = [rng.randint(1, 12) for _ in range(rng.randint(0, 7))]
        room = rng.randint(0, 30)
        sums = {0}
        for s in sizes:
            sums |= {s + x for x in sums}
        chosen = Counter(packing.fullest(room, dict(Counter(sizes))))
        assert sum(s * n for s, n in chosen.items()) == max(s for s in sums if s <= room) and not chosen - Counter(sizes)


def test_licenses(spark):
    mit = license_scan.TEMPLATES["MIT"][2]
    texts = [f"intro words here {mit} and more", "x\nreleased UNDER the mit license\ny", "under the license of nobody", None, "", mit.replace("merge, ", "")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.license): r for r in license_scan.scan_licenses(docs).collect()}
    assert set(got) == {(0, "MIT"), (1, "MIT"), (5, "MIT")}
    assert (got[0, "MIT"].first_word, got[0, "MIT"].share, got[1, "MIT"].first_word, got[1, "MIT"].after_word) == (3, 1.0, 1, 6)
    assert 0.8 <= got[5, "MIT"].share < 1


def test_license_wordings(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    wordings = {
        "Released under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under the Apache License 2.0.": "Apache-2.0",
        "This project is distributed under the terms of the MIT license": "MIT",
        "The code is available under the BSD 3-Clause License.": "BSD",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": "BSD",
        "Published under the ISC licence": "ISC",
        "It is released under the GNU General Public License v2.0": "GPL-2.0",
        "under the terms of version 3 of the GNU General Public License": "GPL-3.0",
        "This tool is licensed under the GPLv3": "GPL-3.0",
        "you may use it under the terms of the GNU General Public License": "GPL",
        "Distributed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "Offered under the GNU Affero General Public License version 3": "AGPL-3.0",
        gnu.format("program", "General", 2): "GPL-2.0",
        gnu.format("program", "General", 3): "GPL-3.0",
        gnu.format("library", "Lesser General", 2.1): "LGPL-2.1",
        gnu.format("library", "Lesser General", 3): "LGPL-3.0",
        gnu.format("program", "Affero General", 3): "AGPL-3.0",
        "Licensed under the MIT License. Licensed under the BSD License.": "BSD MIT",
        "The general public may license a version of this under the counter": "",
    }
    docs = spark.createDataFrame([(w, f"Some words before. {w} And after.") for w in wordings], "doc_id string, text string")
    found = {w: [] for w in wordings}
    for r in license_scan.scan_licenses(docs).collect():
        found[r.doc_id].append(r.license)
    assert {w: " ".join(sorted(names)) for w, names in found.items()} == wordings


def test_quality_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = "crc32(cast(cast(doc_id as string) as binary)) % 3 = 1"
    model = quality.fit(docs, labels.where(f"not {held_out}"))
    tested = docs.join(labels, "doc_id").where(held_out)
    found = tested.select("quality", quality.score(model, tested["text"]).alias("score")).collect()
    for label in (0, 1):
        right = [(r.score >= 0.5) == label for r in found if r.quality == label]
        assert sum(right) / len(right) > 0.95


def test_quality_of_odd_texts(docs, no_docs, spark):
    model = quality.fit(no_docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in docs.select(quality.score(model, docs["text"])).collect()} == {0.5}


def test_empty_tables(no_docs):
    for result in (
        substring_dedup.remove_repeated_passages(no_docs),
        suffix_dedup.remove_repeated_strings(no_docs),
        exact_dedup.copy_groups(no_docs),
        exact_dedup.drop_copies(no_docs),
        jaccard_join.link_similar(no_docs),
        mixing.mix_words(no_docs),
        mixing.mix_documents(no_docs),
        license_scan.scan_licenses(no_docs),
        packing.pack(no_docs, packing.default_tokenizer()),
    ):
        assert result.count() == 0


def test_texts_that_collide_modulo_powers_of_two_stay_apart(spark):
    """Words of a and b that follow the Thue-Morse sequence and its complement."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = one.translate({97: "b", 98: "a"})
    docs = spark.createDataFrame([(i, " ".join([word] * 40)) for i, word in enumerate((one, other))], "doc_id long, text string")
    passages = {r.doc_id: r.n_removed for r in substring_dedup.remove_repeated_passages(docs.select("doc_id", F.substring_index("text", " ", 35).alias("text"))).collect()}
    assert passages == {0: 0, 1: 0}
    assert {r.component_id for r in jaccard_join.link_similar(docs, words=4, percent=85).collect()} == {0, 1}
    single = spark.createDataFrame([(0, one), (1, other)], "doc_id long, text string")
    assert [r.n_removed for r in suffix_dedup.remove_repeated_strings(single, length=1024).collect()] == [0, 0]


def test_any_column_names_pass_the_stages(spark):
    names = ["_gone", "_source", "_last", "_key", "_epochs", "_copy", "row", "key", "gone", "id", "component_id", "n.x"]
    texts = [f"{i} b c d e f g h" for i in range(6)] + ["5 b c d e f g h"]
    table = spark.createDataFrame([(i, text, "s", *["x"] * len(names)) for i, text in enumerate(texts)], ["doc_id", "text", "source", *names])
    for stage, ids in ((jaccard_join.drop_similar, set(range(6))), (mixing.mix_documents, set(range(7))), (exact_dedup.drop_copies, {0, 1, 2, 3, 4, 6})):
        kept = stage(table)
        assert kept.columns == table.columns and {tuple(r)[0] for r in kept.collect()} == ids
