"""The text operators against plain versions, on small made-up rows with odd cases."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from careledger.llm import bpe, contamination, language, licenses, lines, neighbours, ngram_model, simhash, token_counts, toxicity

TEXTS = [None, "", " ", "a", "It's  a test,\n\nisn't it?  ", "tab\tand\x1cseparator   x", "naïve 你好 123 \U0001f600", "word " * 3000, "a", "nul\0 inside"]
SENTENCE = "one two three four five six seven eight nine ten eleven twelve"


@pytest.fixture()
def documents(spark):
    rows = [(k if k != 3 else None, text, "clash", 1.0) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, score double")


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_ranks(bpe.ranks_path())


def texts(spark, *values):
    return spark.createDataFrame([(k, value) for k, value in enumerate(values)], "doc_id long, text string")


def test_encoding_equals_the_tokenizer_library_and_decodes(documents, ranks):
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(documents, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.words == "clash"
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_very_long_runs_are_encoded_and_counted(spark, ranks):
    runs = [" " * 2_000_000 + "x", "a\n" + "\t " * 700_000, "-" * 1_000_000, " " * 1500 + "end"]
    frame = spark.createDataFrame([(f"id {k}", text) for k, text in enumerate(runs)], "doc_id string, text string")
    rows = bpe.decode(bpe.encode(frame, ranks, word_lists=70), ranks).collect()
    assert {bytes(r.decoded).decode() for r in rows} == set(runs)
    counts = sorted(r.n_tokens for r in token_counts.lengths(frame, ranks).collect())
    assert counts == sorted(len(r.token_ids) for r in rows)
    library = bpe.tokenizer(ranks)
    assert next(r.token_ids for r in rows if r.doc_id == "id 3") == library.encode_ordinary(runs[3])
    assert bpe.encode(frame.limit(0), ranks).count() == 0


def test_token_totals_for_every_limit(spark, ranks):
    lengths = [0, 3, 3, 1500, 4000]
    frame = spark.createDataFrame([(x,) for x in lengths], "n_tokens long")
    rows = token_counts.by_context_limit(frame).collect()
    assert {r.context_limit for r in rows} == set(lengths)
    for r in rows:
        assert r.kept_tokens == sum(min(x, r.context_limit) for x in lengths)
        assert r.longer_documents == sum(x > r.context_limit for x in lengths)
    assert token_counts.by_context_limit(frame.limit(0)).count() == 0
    assert [r.n_tokens for r in token_counts.lengths(texts(spark, None, ""), ranks).collect()] == [0, 0]


def test_nearest_vectors_with_ties_and_unusable_ones(spark):
    vectors = [[1.0, 0.0], [1.0, 0.0], [0.0, 1.0], [2.0, 0.1], [0.0, 0.0], None, [float("nan"), 1.0], [1.0, None], [1.0, 0.0]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    rows = neighbours.nearest(frame, F.col("vec_id") == 0, 5).orderBy("rank").collect()
    assert [r.vec_id for r in rows] == [1, 8, 3, 2]
    assert rows[0].score == rows[1].score == 1.0
    assert neighbours.nearest(frame.limit(0), F.lit(True), 5).count() == 0


def test_nearest_vectors_are_mostly_found(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 16))
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(frame, F.col("vec_id") % 50 == 0, 5).collect()}
    scores = units[::50] @ units.T
    scores[np.arange(30), np.arange(0, 1500, 50)] = -2
    true = {(50 * q, int(v)) for q, row in enumerate(scores) for v in np.argsort(-row)[:5]}
    assert len(true & found) >= 0.9 * len(true)


def test_licenses_places_and_suppression(spark):
    frame = texts(spark, None, "The MIT-License, not permit license. Apache\nlicense", "GNU Lesser General Public License, version 2.1", "SPDX-License-Identifier: BSD-3-Clause")
    rows = {r.doc_id: r for r in licenses.scan(frame).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].labels, rows[0].score) == (0, 0, None, "", 0.0)
    assert (rows[1].n_words, rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].base_labels) == (8, 2, 1, 6, "apache,mit")
    assert rows[2].labels == "gpl,lgpl-2.1"
    assert rows[3].labels == "bsd-3-clause" and rows[3].score == 1.0


def test_licenses_are_found_by_any_single_mark(spark):
    marks = {
        "see eclipse.org/legal/epl-2.0": "epl-2.0",
        "see wtfpl.net": "wtfpl",
        "see scripts.sil.org/ofl": "ofl-1.1",
        "see mariadb.com/bsl11": "busl-1.1",
        "under MIT No Attribution": "mit-0",
    }
    rows = licenses.scan(texts(spark, *marks)).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(marks.values())
    assert min(r.score for r in rows) >= 0.9


def spellings(pattern):
    """Strings that a signature matches, with and without its optional parts, and with line breaks for spaces."""

    def alternatives(at):
        found, heads = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                found, heads, at = found + heads, [""], at + 1
                continue
            if pattern[at] == "(":
                part, at = alternatives(at + 1)
            elif pattern[at] == "[":
                end = pattern.index("]", at)
                part, at = list(pattern[at + 1 : end]), end
            elif pattern.startswith(r"\S*", at):
                part, at = [""], at + 2
            else:
                at += pattern[at] == "\\"
                part = [pattern[at]]
            at += 1
            if pattern[at : at + 1] == "?":
                part, at = [*part, ""], at + 1
            heads = [a + b for a in heads for b in part]
        return found + heads, at

    return [x.replace(" ", "\n  ") for x in alternatives(0)[0]]


def test_license_keywords_stand_in_every_match():
    for label, _, address_words, address, name_words, name in licenses.LICENSES:
        for keywords, pattern in ((address_words, address), (name_words, name)):
            for spelling in spellings(pattern):
                if spelling.split() != ["simplified", "license"]:
                    assert all(x in spelling for x in keywords.split()), (label, spelling)


def test_licenses_are_found_across_line_breaks(spark):
    wrapped = {
        "GNU General\nPublic License version 3": "gpl,gpl-3.0",
        "Permission is\n hereby granted, free of charge, to any\nperson obtaining a copy": "mit",
        "SIL Open\nFont License": "ofl-1.1",
        "All rights\nreserved": "proprietary",
        "Creative Commons\nAttribution 4.0 International License": "cc-by-4.0",
        "CC-BY-SA-4.0": "cc-by-sa-4.0",
        "CC\n  BY 4.0": "cc-by-4.0",
    }
    rows = licenses.scan(texts(spark, *wrapped)).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(wrapped.values())


def test_license_addresses_and_short_names_give_their_own_label(spark):
    marks = {
        "gnu.org/licenses/gpl-2.0.html": "gpl-2.0", "gnu.org/licenses/lgpl-2.1.html": "lgpl-2.1", "gnu.org/licenses/gpl-3.0.en.html": "gpl-3.0",
        "opensource.org/licenses/mit-0": "mit-0", "opensource.org/licenses/MIT.": "mit", "under GPLv3": "gpl-3.0", "GPL v2 or later": "gpl-2.0", "MPL 2.0": "mpl-2.0",
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": "apache-2.0,mit", "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache-2.0,mit",
        "SPDX-License-Identifier: LGPL-2.1-only": "lgpl-2.1", "cecill.info/licences/licence_cecill_v2.1-en.html": "cecill-2.1",
    }
    rows = licenses.scan(texts(spark, *marks)).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(marks.values())


def test_many_mentions_in_one_text_are_scanned(spark):
    text = "GNU Lesser General Public License version 3, or the MIT License. " * 10_000
    row = licenses.scan(texts(spark, text)).first()
    assert (row.n_base, row.first_word, row.labels) == (20_000, 2, "gpl,lgpl-3.0,mit")


def test_suppression_equals_comparing_all_detections(spark):
    text = "see gnu lesser general public license, version 3.0 and affero general public license; gplv3 gpl-2.0, 3-clause bsd license, all rights reserved"
    untagged = [rule for rule in licenses.rules() if rule["sure"] < 1 and all(x in text for x in rule["keywords"])]
    found = [(m.start(), m.end(), rule["place"]) for rule in untagged for m in re.finditer(rule["pattern"], text)]
    covers = lambda y, x: y != x and y[0] <= x[0] and y[1] >= x[1] and (y[1] - y[0] > x[1] - x[0] or y[2] < x[2])
    expected = sorted(x for x in found if not any(covers(y, x) for y in found))
    rows = spark.createDataFrame([(text,)], "text string").select(F.inline(licenses.detections(F.col("text")))).collect()
    assert sorted((r.start, r.end, r.place) for r in rows) == expected and len(expected) < len(found)


def test_languages_are_told_apart(spark):
    labelled = spark.createDataFrame([("the cat and the dog with that thing", "en"), ("der hund und die katze nicht ohne das ding", "de"), (None, "en"), ("x", None)], "text string, lang string")
    prototypes = language.learn(labelled)
    rows = language.predict(texts(spark, "that dog and the cat", "und nicht die katze", None, "123 !"), prototypes).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["en", "de", "und", "und"]
    assert language.predict(texts(spark, "word"), {}).first().lang_pred == "und"


def test_benchmark_passages_survive_small_changes(spark):
    item = " ".join(f"w{k}" for k in range(40))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    frame = texts(spark, f"before {item} after", f"before {item.replace('w39', 'other')} after", "nothing of the kind here at all", None)
    found = contamination.passages(frame, benchmark).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 7), (1, 7)]
    assert sorted(r.doc_id for r in contamination.without_passages(frame, benchmark).collect()) == [2, 3]


def test_benchmark_items_with_one_edited_word_are_found(spark):
    # Items and texts are made-up words.
    random = np.random.default_rng(8)
    prose = lambda n: [f"w{k}" for k in random.integers(0, 3000, n)]
    items = {n: prose(n) for n in (16, 20, 30, 40, 60)}
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()] * 2, "item_id long, text string")
    rows = []
    for n, words in items.items():
        for place in range(n):
            for edited in ([*words[:place], "new", *words[place + 1 :]], [*words[:place], "new", *words[place:]], words[:place] + words[place + 1 :]):
                rows += [(n, " ".join(edited)), (n, " ".join(prose(30) + edited + prose(5)))]
        half = n // 2
        rows += [(None, " ".join(prose(200))), (None, " ".join(words[:half] + prose(half)))]
    frame = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.passages(frame, benchmark).collect()}
    assert found == {(k, n) for k, (n, _) in enumerate(rows) if n}
    assert contamination.passages(frame, benchmark.limit(0)).count() == 0


def test_repeated_and_edited_lines_go(spark):
    edited = [SENTENCE.replace("six", "6"), SENTENCE.replace("one ", ""), SENTENCE + " more", SENTENCE.replace("two three", "three two")]
    frame = texts(spark, f"{SENTENCE}\n\nshort", "short\nshorter", *edited, None, "")
    rows = {r.doc_id: r for r in lines.without_repeated_lines(frame).collect()}
    assert rows[0].text == f"{SENTENCE}\n\nshort" and rows[0].lines_removed == 0
    assert rows[1].text == "shorter"
    assert [rows[k].text for k in (2, 3, 4)] == ["", "", ""]
    assert rows[5].text == edited[3]
    assert rows[6].text is None and rows[7].text == ""


def one_edit(a, b):
    """Whether one word put in, left out or replaced makes two different word lists equal."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(a == b[:k] + b[k + 1 :] for k in range(len(b)))


def test_every_line_one_edit_from_any_earlier_one_goes(spark):
    # Lines are made up for the test; repeated words make other orders of them look alike.
    random = np.random.default_rng(5)
    base = "a b a c a d e a b f g h".split()
    family = [[*base[:9], "new", *base[9:]], base, ["other", *base], "a c a b a d e a b f g h".split()]
    for k in range(150):
        line = list(base)
        for _ in range(random.integers(1, 3)):
            place, kind = random.integers(len(line)), random.integers(3)
            line[place : place + (kind > 0)] = [] if kind == 2 else [f"w{random.integers(40)}"]
        family.append(line)
    near = [any(line == x or one_edit(line, x) for x in family[:k]) for k, line in enumerate(family)]
    rows = lines.without_repeated_lines(texts(spark, *map(" ".join, family))).orderBy("doc_id").collect()
    assert near[:4] == [False, True, True, False] and sum(near) > 50
    assert [r.lines_removed == 1 for r in rows] == near


def test_toxic_words_are_recognised_when_spelled_apart(spark):
    # Insults and fillers are made up for the test.
    random = np.random.default_rng(3)
    filler = lambda: " ".join("".join(random.choice(["ba", "do", "ki", "mu", "re", "so"], 3)) for _ in range(12))
    rows = [(f"{filler()} {'grumpfel' if k % 4 else 'snorzak'} {filler()}" if k % 2 else filler(), k % 2) for k in range(200)]
    model = toxicity.learn(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    frame = texts(spark, f"{filler()} grumpfel", f"grum-pfel {filler()}", filler(), None, "")
    scores = [r.score for r in toxicity.score(frame, model).orderBy("doc_id").collect()]
    assert scores[0] > 0.7 and scores[1] > scores[2] and max(scores[2:]) < 0.7
    apart = texts(spark, f"{filler()} g.r.u.m.p.f.e.l", f"g-r-u-m-p-f-e-l {filler()}", "b.a.d.o.k.i it's a b, c")
    assert [r.score > 0.7 for r in toxicity.score(apart, model).orderBy("doc_id").collect()] == [True, True, False]
    shared = [set(np.concatenate([place for place, *_ in toxicity.Letters([x]).sequences()]).tolist()) for x in ("grumpfel", "gxrxuxmxpxfxexl")]
    assert shared[0] & shared[1]
    assert toxicity.learn(spark.createDataFrame([], "text string, toxic int")) is None
    assert toxicity.score(frame, None).where("score > 0").count() == 0


def test_toxic_words_are_learned_although_clean_texts_quote_them(spark):
    # Insults and fillers are made up for the test.
    random = np.random.default_rng(4)
    filler = lambda: " ".join("".join(random.choice(["ba", "do", "ki", "mu", "re", "so"], 3)) for _ in range(12))
    rows = [(f"{filler()} grumpfel" if k % 2 else filler(), k % 2) for k in range(200)]
    model = toxicity.learn(spark.createDataFrame([*rows, (f"{filler()} grumpfel", 0)], "text string, toxic int"))
    scores = [r.score for r in toxicity.score(texts(spark, f"{filler()} grumpfel", filler()), model).orderBy("doc_id").collect()]
    assert scores[0] > 0.7 > scores[1]


def test_near_duplicates_equal_brute_force(spark, documents):
    grouped = simhash.near_duplicates(documents, F.col("doc_id"), 3, 3).collect()
    prints = {r.key: r.fingerprint for r in grouped}
    assert prints[0] == prints[1] == prints[2] == 0
    assert {r.component for r in grouped if r.fingerprint == 0} == {0}
    values = np.unique(np.random.default_rng(2).integers(0, 2**64, 400, np.uint64))
    values = np.unique(np.concatenate([values, values[:100] ^ np.uint64(5), values[:50] ^ np.uint64(1 << 63)]))
    trie = simhash.Trie(values)
    found = {(a, b) for x, y in simhash.close_pairs(trie, trie, 3) for a, b in zip(x.tolist(), y.tolist(), strict=True) if a < b}
    close = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values[None]) <= 3, 1))
    assert found == {tuple(x) for x in close.tolist()}
    assert simhash.keep_first(documents, 3, 3).count() == len({r.component for r in grouped})


def test_pair_model_counts_and_sums_to_one(spark, scratch_dir):
    train = ["a b a c a b", "b a d", "A a b", None]
    model = ngram_model.learn(texts(spark, *train), scratch_dir, shards=3)
    counts = Counter(token for text in train for token in [*(text or "").lower().split(), "\n"])
    assert (model.tokens, model.words) == (sum(counts.values()), len(counts))
    one = {r.text: r for r in ngram_model.score(texts(spark, "", "a", "b", "c", "d", "new", "a a"), model).collect()}
    expected = sum(math.log10((counts[x] + 1) / (model.tokens + model.words + 1)) for x in ("a", "\n"))
    assert one["a"].base_score == pytest.approx(expected) and one["new"].n_known == 1
    _, token, before = ngram_model._tokens(pa.array(["a b c d new"]))
    following = ngram_model.next_probabilities(model, np.append(token[:5], ngram_model.END), before[0])
    assert following.sum() == pytest.approx(1)
