"""Corpus operators against brute force, round trips and hand-built odd rows.

All texts, labels and credentials here are made up for the tests.
"""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from speedwatch.llm import licenses, mixing, neighbours, packing, passages, quality, secret_scan, simhash, toxicity, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed, count=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, count)) + "."


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, a repeated row, a row without an id, a long text, and a clashing column."""
    texts = [(1, prose(1)), (2, prose(1)), (3, None), (4, ""), (5, prose(5)), (5, prose(5)), (None, prose(6)), (7, prose(7, 20_000)), (8, "a b")]
    return spark.createDataFrame([(i, t, "en" if i else None, "s1", 0, "x") for i, t in texts], DOCS).cache()


def test_simhash_components_equal_brute_force(spark):
    texts = [prose(k // 4).replace("w7 ", "w8 " * (k % 4)) for k in range(80)] + ["", None, "A b", "a B"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)}


def test_one_id_with_several_texts_keeps_every_group(spark):
    a, b, c = prose(301), prose(302), prose(303)
    docs = spark.createDataFrame([(5, a), (9, a), (5, b), (2, b), (5, c), (7, c)], "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in simhash.keep_one_of_each(docs).collect()} == {(5, a), (2, b), (5, c)}


def test_index_links_equal_all_pairs():
    rng = np.random.default_rng(0)
    codes = np.uint64(0xABCD << 48) | np.unique(rng.integers(0, 1 << 12, 300)).astype(np.uint64)
    codes = codes[np.argsort(simhash._gray_rank(codes))]
    first = simhash.link_group(codes, 2, 32)
    near = np.bitwise_count(codes[:, None] ^ codes) <= 2
    for _ in codes:
        near = near | (near.astype(int) @ near.astype(int) > 0)
        if (near == (near.astype(int) @ near.astype(int) > 0)).all():
            break
    assert (first == near.argmax(1)).all()


def test_quality_measures(spark):
    texts = ["a b c d e f a b c d e g", "x y\nx y\n\nz #$", "é b", "", None, "k " * 30]
    rows = quality.rate_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), [0.0] * 2 * quality.BUCKETS).select("row.doc_id", "rating.*").orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        w = (text or "").split()
        windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {i + k for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))


def test_secret_spans_equal_plain_matching(spark):
    texts = ["é token = 'abcdef12'", "AKIA" + "A" * 16, "0" * 24, "secret=token:abcdefgh", "toKen=abcdefgh", "ghp_" + "a1" * 18, "pass", None]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        plain = [(m.start(), k, kind, m.end()) for k, (kind, p, g, least) in enumerate(secret_scan.RULES) for m in re.finditer(p, text or "", re.ASCII) if m.end(g) - m.start(g) >= least]
        assert found[i] == [(kind, a, b) for a, _, kind, b in sorted(plain)]
    assert found[3] == found[4] == [] and found[0] and found[5]


def test_masking_keeps_other_rows(odd, spark):
    out = secret_scan.mask_secrets(odd)
    assert out.columns == odd.columns and out.drop("n_chars").exceptAll(odd.drop("n_chars")).count() == 0


def test_private_keys_are_masked_whole(spark):
    # The keys are random characters, made up for the test.
    lines = ["".join(np.random.default_rng(k).choice(list("ABCDwxyz0189+/"), n)) for k, n in enumerate([64, 64, 22])]
    begin, end, body = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "\n".join(lines) + "=="
    encrypted = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'0A' * 16}\n\n{body}"
    keys = [f"{begin}\n{body}\n{end}", f"{begin}\n{body}", f"{begin}\n{encrypted}\n{end}", f"{begin}\n{body}\n{end}".replace("\n", "\\n"), f"{begin}\r\nAB==\r\n{end}", begin]
    docs = spark.createDataFrame([(i, f"Before it.\n{key}\nAfter it, more text.") for i, key in enumerate(keys)], "doc_id long, text string")
    assert {r.text for r in secret_scan.mask_secrets(docs).collect()} == {"Before it.\n[secret]\nAfter it, more text."}
    assert secret_scan.trigram_query(secret_scan.RULES[-1][1]) == secret_scan.trigram_query("-----BEGIN [A-Z ]*PRIVATE KEY-----")


def test_packing_restores_every_token(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(odd.where("doc_id != 5"), path).collect()
    texts = {r.doc_id: r.text or "" for r in odd.where("doc_id != 5").collect()}
    for doc_id, text in texts.items():
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc_id)
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sequences.values())


def test_mixing_reaches_weights_and_passes_shortages_to_siblings(spark):
    rows = [(i, "w " * 10, lang, source) for i, (lang, source) in enumerate([("en", "a")] * 300 + [("en", "b")] * 300 + [("de", "c")] * 300 + [("en", "d")] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix_sources(docs, F.lit("web"), {"lang": {"en": 3.0, "de": 1.0}}, tokens=4000, epochs=2)
    got = {r.source: r.n for r in mixed.groupBy("row.source").agg(F.sum(F.expr("tokens * copies")).alias("n")).collect()}
    assert got["d"] == 100 and abs(got["a"] - 1450) <= 10 and abs(got["b"] - 1450) <= 10 and abs(got["c"] - 1000) <= 10


def test_archives_round_trip(spark, tmp_path):
    big = "é" * 600
    pages = spark.createDataFrame([(1, "http://a", big), (2, None, big), (3, "u", "small"), (4, "u", "small"), (5, "u", None)], "page_id long, url string, html string")
    whole = warc.write_archives(pages, str(tmp_path / "archives"))
    rows = {r.page_id: r for r in warc.read_archives(warc.normalise_archives(whole, str(tmp_path / "archives"))).collect()}
    assert {i: (r.payload_bytes, r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: (1200, "revisit", 2), 2: (1200, "response", None), 3: (5, "response", None), 4: (5, "response", None), 5: (0, "response", None)
    }


def test_neighbours_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 24))
    x[100:400] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5, shard_rows=1000).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        best = np.lexsort((np.arange(3000), -score))[:5]
        hits += len(set(best.tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 300 and hits >= 0.9 * 300


def test_toxicity_generalises_to_misspellings():
    rng = np.random.default_rng(4)
    texts = [prose(k) + (" blorgish" * 3 if k % 3 == 0 else "") for k in rng.permutation(600)]
    labels = np.array(["blorgish" in t for t in texts], np.int64)
    bags = [tuple(np.array(v) for v in toxicity._bag(t)) for t in texts]
    model = toxicity.fit(bags, labels)
    logit = lambda t: sum(model.push[i] * s for i, s in zip(*toxicity._bag(t), strict=True)) + model.bias
    assert logit(prose(9001) + " blorgishh blorgishly blorgish") > 0 > logit(prose(9002))


def test_repeated_passages_stay_once(spark):
    shared = " ".join(prose(k, 15) for k in range(100, 105))
    docs = spark.createDataFrame([(i, f"{prose(i, 12)} {shared} {prose(50 + i, 12)}") for i in range(5)] + [(9, None), (10, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in passages.remove_repeated_passages(docs).select("row.doc_id", "text", "removed").collect()}
    assert shared in rows[0].text and rows[0].removed == 0 and rows[9].text is None and rows[10].text == ""
    for i in range(1, 5):
        assert rows[i].removed == 5 and prose(i, 12) in rows[i].text and prose(50 + i, 12) in rows[i].text and prose(102, 15) not in rows[i].text


def test_repeated_passages_are_removed_to_their_last_sentence(spark):
    shared = f"{prose(200, 45)} {prose(201, 30)}"
    docs = spark.createDataFrame([(i, f"{prose(i, 12)} {shared} {prose(50 + i, 12)}") for i in range(3)], "doc_id long, text string")
    rows = {r.doc_id: r for r in passages.remove_repeated_passages(docs).select("row.doc_id", "text", "removed").collect()}
    assert shared in rows[0].text
    for i in (1, 2):
        assert rows[i].removed == 2 and rows[i].text.split() == f"{prose(i, 12)} {prose(50 + i, 12)}".split()


def test_runs_cover_what_all_long_enough_runs_cover():
    rng = np.random.default_rng(3)
    for _ in range(300):
        shared = [prose(rng.integers(1 << 30), n) for n in rng.choice([1, 3, 8, 15, 25, 45], rng.integers(1, 7))]
        one, other = ([prose(rng.integers(1 << 30), 9), *shared, prose(rng.integers(1 << 30), 30)] for _ in range(2))
        known = {h for h, _, _ in passages.runs(one)}
        covered = {i for h, first, end in passages.runs(other) if h in known for i in range(first, end)}
        count = sum(len(x.split()) for x in shared)
        whole = count >= (40 if len(shared) == 1 else 20)
        assert covered == (set(range(1, len(shared) + 1)) if whole else set())


def test_common_and_rare_runs_keep_the_same_place(spark):
    places = [(run, doc, 0, first, first + 1) for run, docs in ((1, 300), (2, 5), (3, 1), (4, 2)) for doc in range(docs) for first in (0, 3)[: 1 + doc % 2]]
    places += [(2, None, 7, 1, 2), (5, None, 7, 1, 2)]
    found = spark.createDataFrame(places, "run long, doc_id long, version long, first int, end int").cache()
    first = {run: min(((p[1] is not None, p[1] or 0), *p[1:4]) for p in places if p[0] == run)[1:] for run in (1, 2, 4)}
    expected = Counter((*p, first[p[0]]) for p in places if p[0] in first)
    for part in (0, 0.01, 1):
        assert Counter((*r[:5], tuple(r.kept)) for r in passages._with_kept(found, part).collect()) == expected


def test_repeated_passages_in_odd_rows(odd, spark):
    """Copies lose what the first document holds; repeated rows are one document; other columns stay."""
    cut = passages.remove_repeated_passages(odd).select("row.*", F.col("removed")).collect()
    assert Counter((r.doc_id, r.removed) for r in cut) == Counter({(1, 0): 1, (2, 1): 1, (3, 0): 1, (4, 0): 1, (5, 0): 2, (None, 0): 1, (7, 0): 1, (8, 0): 1})
    assert passages.remove_repeated_passages(odd.limit(0)).count() == 0


def test_license_notices(spark):
    texts = [f"{prose(1)}\nReleased under the MIT License.\n{prose(2)}", prose(3), "licensed under the apache license, version 2.0!", None, ""]
    rows = licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in rows} == {(0, "MIT"), (2, "Apache-2.0")}


def test_license_notices_wrapped_over_lines(spark):
    texts = [
        "This work is licensed under the GNU General Public License,\nversion 3.",
        f"{prose(1)}\n# Licensed under the Apache License,\n# Version 2.0.\n{prose(2)}",
        "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated documentation files.",
        "Released under the MIT License.\nReleased under the MIT License.",
    ]
    rows = licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.sentence, r.contained) for r in rows) == [
        (0, "GPL-3.0", 0, 1.0), (1, "Apache-2.0", 1, 1.0), (2, "MIT", 0, 1.0), (3, "MIT", 0, 1.0), (3, "MIT", 1, 1.0)
    ]


def test_license_notices_inside_long_sentences(spark):
    words = lambda seed: prose(seed, 40).rstrip(".")
    notices = [(name, text.rstrip(".")) for name, texts in licenses.NOTICES.items() for text in texts]
    texts = ["This project is released under the MIT License, see LICENSE for details."] + [f"{words(k)} {text} {words(k + 50)}" for k, (_, text) in enumerate(notices)]
    rows = licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(0, "MIT"), *((k + 1, name) for k, (name, _) in enumerate(notices))} <= {(r.doc_id, r.license) for r in rows if r.contained == 1}


def test_license_notices_equal_brute_force(spark):
    """Whole, shortened and lengthened notices, made up for the test, against every window of every text."""
    rng = np.random.default_rng(11)
    split = lambda text: [w for w in re.split(r"[\W_]+", text.lower()) if w]
    shingles = lambda text: [tuple(split(text)[i : i + 5]) for i in range(len(split(text)) - 4)]
    wanted = [(name, list(dict.fromkeys(shingles(text)))) for name, texts in licenses.NOTICES.items() for text in texts]
    notices, texts = [text for group in licenses.NOTICES.values() for text in group], []
    for k in range(150):
        words = notices[k % len(notices)].split()
        words = words[rng.integers(0, 3) : len(words) - rng.integers(0, 3)]
        if k % 3 == 0:
            words.insert(rng.integers(0, len(words) + 1), "really")
        texts.append(f"{prose(k, 30)} {' '.join(words)} {prose(k + 500, 30)}")
    expected = {}
    for k, text in enumerate(texts):
        found = shingles(text)
        for name, template in wanted:
            best = max(len(set(template) & set(found[i : i + len(template) + 5])) for i in range(len(found))) / len(template)
            if best >= 0.8:
                expected[k, name] = max(best, expected.get((k, name), 0))
    rows = licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r.doc_id, r.license): r.contained for r in rows.groupBy("doc_id", "license").agg(F.max("contained").alias("contained")).collect()} == expected
    assert 40 < len(expected) < 150 and any(share < 1 for share in expected.values())


def test_license_notices_in_odd_rows(spark):
    """Repeated rows count once, long texts are read to their end, and other columns do not disturb."""
    long_text = f"{prose(1, 60_000)} Licensed under CC BY 4.0. {prose(2, 50)}"
    rows = [(1, long_text, "x", 1.0), (1, long_text, "x", 1.0), (None, "Released under the MIT License.", None, None), (3, None, "x", 1.0)]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string, license string, contained double")).collect()
    assert sorted(((r.doc_id, r.license, r.sentence, r.contained) for r in found), key=str) == [(1, "CC-BY-4.0", 1, 1.0), (None, "MIT", 0, 1.0)]


def test_odd_rows_and_empty_tables(odd, spark):
    kept = simhash.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 3, 5, None, 7, 8])
    empty = odd.limit(0)
    for result in (simhash.near_duplicates(empty), secret_scan.find_secrets(empty), licenses.find_notices(empty), mixing.mixed_documents(empty, F.lit("x"), {})):
        assert result.count() == 0
    assert mixing.mixed_documents(odd, F.lit("x"), {}).columns == odd.columns
    assert quality.keep_good_documents(odd, spark.createDataFrame([(1, 1)], "doc_id long, quality int")).count() == 6


def test_toxicity_is_trained_and_scored_by_spark(spark):
    texts = [prose(k) + (" blorgish" * 3 if k % 3 == 0 else "") for k in range(800)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(700)] + [(None, 1), (750, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert len(scores) == 802 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[k] >= 0.5) == (k % 3 == 0) for k in range(700, 800)]
    assert sum(right) >= 90
    unlabelled = toxicity.train(docs, labels.limit(0))
    assert {r.score for r in toxicity.score(docs, unlabelled).collect()} == {0.5}


def test_scores_use_the_words_that_training_uses(spark):
    model = toxicity.ToxicityModel(np.linspace(-3, 3, toxicity.BUCKETS), 0.1)
    texts = ["some words", "some\u00a0words", "  some \n words ", "", None, " \t"]
    scores = [r.score for r in toxicity.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()]
    assert len(set(scores[:3])) == 1 and len(set(scores[3:])) == 1
