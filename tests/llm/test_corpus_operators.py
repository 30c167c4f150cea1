"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from starloom.llm import (
    decontamination, digest_index, language_models, license_scan, quality_model, repeated_passages, shingle_join,
    source_mix, token_counts, token_store,
)
from starloom.llm.phrase_index import PhraseIndex

SCHEMA = "doc_id long, text string, lang string, source string, n_shingles long, place long"


def _words(text):
    return (text or "").encode().lower().split()


@pytest.fixture(scope="module")
def texts():
    """Random sentences with exact, folded and edited copies, a shared passage and odd texts."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdefgéß", k=pick.randint(1, 7))) for _ in range(400)]

    def sentence(words):
        return pick.choices(vocabulary, k=words)

    passage = sentence(60)
    rows = [" ".join(sentence(pick.randint(40, 160))) for _ in range(30)]
    rows += [rows[0], rows[0].upper(), rows[1] + "\n"]
    for copy in range(12):
        words = rows[2].split()
        words[copy * 3] = f"edit{copy}"
        rows.append(" ".join(words))
    rows += [" ".join(sentence(20) + passage + sentence(15)) for _ in range(5)]
    rows += [None, "", "  ", "one", "One", "a  b", "tab\tand \n end ", "...", "a a a a a a a a a a a a"]
    return list(enumerate(rows, start=1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "s" + str(i % 3) if i % 7 else None, 0, 0) for i, t in texts], SCHEMA)


def _components(texts):
    """Shingle count and smallest linked doc_id of each text, by comparing all pairs."""
    sets = {}
    for doc_id, text in texts:
        words = _words(text)
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    roots = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    roots[a] = roots[b] = min(roots[a], roots[b])
    return {doc_id: (len(own), roots[doc_id]) for doc_id, own in sets.items()}


def test_near_duplicates_equal_all_pairs(docs, texts):
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in shingle_join.near_duplicates(docs).collect()}
    assert found == _components(texts)


def test_near_duplicates_link_texts_whose_rarest_shingles_no_others_have(spark):
    rows = []
    for n in range(12):
        start = [f"w{n}x{i}" for i in range(11)]
        ends = [["a", "b"], ["c", "d"], ["c", "e"]]
        rows += [" ".join(start + end) for end in ends]
        # Makes the endings frequent, so that the three texts' rarest shingles lie in what all of them share.
        rows.append(" ".join(" ".join(start[7:] + end) for end in ends * 9))
    texts = list(enumerate(rows, start=1))
    expected = _components(texts)
    assert all(expected[4 * n + 3][1] == 4 * n + 2 for n in range(12))
    found = shingle_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == expected


def test_near_duplicates_among_many_edited_copies_equal_all_pairs(spark):
    pick = random.Random(11)
    texts = []
    for length in (12, 60, 400):
        base = [f"t{length}w{i}" for i in range(length)]
        for copy in range(20):
            edits = pick.sample(range(length), pick.randrange(1 + length // 20))
            texts.append((len(texts), " ".join(f"e{copy}x{i}" if i in edits else word for i, word in enumerate(base))))
    found = shingle_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == _components(texts)


def test_exact_duplicates_keep_the_largest_id(docs, texts):
    groups = collections.defaultdict(list)
    for doc_id, text in texts:
        groups[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(doc_id)
    expected = {i: (max(own), len(own), i == max(own), digest) for digest, own in groups.items() for i in own}
    found = digest_index.deduplicate(docs, docs).collect()
    assert {row.doc_id: (row.keep_id, row.group_size, row.kept, row.text_sha256) for row in found} == expected


def test_texts_unknown_to_the_history_are_grouped_apart(spark):
    history = spark.createDataFrame([(1, "old"), (2, "OLD")], "doc_id long, text string")
    new = spark.createDataFrame([(5, "old"), (6, "new"), (7, "New")], "doc_id long, text string")
    found = {row.doc_id: (row.keep_id, row.kept) for row in digest_index.deduplicate(new, history).collect()}
    assert found == {5: (2, False), 6: (7, False), 7: (7, True)}


def test_perfect_hash_gives_each_digest_its_own_slot():
    digests = np.frombuffer(b"".join(hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)), np.uint8).reshape(-1, 32)
    sizes, bits, slots = digest_index.perfect_hash(digests)
    assert sorted(slots) == list(range(3000))
    assert (digest_index.find_slots(digests, sizes, bits) == slots).all()


def test_token_counts_equal_the_library(docs, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    counter = token_counts.PrefixCounter(model)
    found = {row.doc_id: row for row in token_counts.count_tokens(docs, model, limit=20).collect()}
    for doc_id, text in texts:
        text = text or ""
        assert found[doc_id].n_tokens == len(counter.model.encode(text))
        assert len(counter.model.encode(text[: found[doc_id].fitting_chars])) <= 20


def test_token_shards_give_back_every_document(spark, docs, texts, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    encoder = token_store.TextEncoder(definition)
    token_store.write_tokens(docs, definition, str(tmp_path / "shards"))
    found = {row.doc_id: (row.start, row.n_tokens, row.ids_crc32)
             for row in token_store.read_token_documents(spark, str(tmp_path / "shards")).collect()}
    start, expected = 0, {}
    for doc_id, text in texts:
        ids = [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected[doc_id] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert found == expected


def test_wavelet_matrix_answers_access_rank_and_select():
    ids = np.random.default_rng(1).integers(0, 300, 3000).astype(np.uint32)
    matrix = token_store.WaveletMatrix.build(ids, 9)
    assert (matrix.ids() == ids).all() and (matrix.at(np.arange(3000)) == ids).all()
    assert (matrix.find(7) == np.flatnonzero(ids == 7)).all()
    assert matrix.count(np.array([7]), np.array([2000]))[0] == (ids[:2000] == 7).sum()


def test_phrase_index_finds_all_places():
    symbols = np.array([1, 2, 1, 2, 1, 0, 2, 1, 2, 0])
    found = PhraseIndex(symbols).search(np.array([[1, 2], [2, 0], [9, 9]]), np.array([2, 1, 2]))
    assert sorted(zip(*(part.tolist() for part in found))) == [(0, 0), (0, 2), (0, 7), (1, 1), (1, 3), (1, 6), (1, 8)]


def test_repeated_passages_cover_all_shared_windows(docs, texts):
    places, expected, found = collections.defaultdict(list), collections.defaultdict(set), collections.defaultdict(set)
    for doc_id, text in texts:
        words = _words(text)
        for i in range(len(words) - 49):
            places[tuple(words[i : i + 50])].append((doc_id, i))
    for own in places.values():
        for doc_id, i in own if len(own) > 1 else ():
            expected[doc_id] |= set(range(i, i + 50))
    for row in repeated_passages.repeated_passages(docs).collect():
        found[row.doc_id] |= set(range(row.start, row.end))
    assert found == expected and len(expected) >= 5


def test_benchmark_passages_in_one_and_several_passes(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, None), (3, "x a, B! y q r"), (5, "a b a b a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b"), (2, "q"), (4, None), (5, "b a")], "item_id long, text string")
    for size in (1000, 1):
        rows = decontamination.find_benchmark_passages(docs, items, size).collect()
        assert {row.doc_id: (row.n_words, row.n_hit, list(row["items"])) for row in rows} == {
            1: (4, 2, ["1"]), 2: (0, 0, []), 3: (6, 3, ["1", "2"]), 5: (6, 6, ["1", "5"])}
    assert decontamination.find_benchmark_passages(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_mix_meets_targets_and_never_exceeds_repeats(docs, texts):
    rows = source_mix.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    taken, targets = collections.Counter(), {}
    for row in rows:
        assert 0 <= row.copies <= 2 and row["size"] == len(_words(texts[row.doc_id - 1][1]))
        taken[row.source] += row.copies * row["size"]
        targets[row.source] = row.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row["size"] for row in rows))
    assert all(abs(taken[source] - target) <= 160 for source, target in targets.items())


def test_licences_are_found_and_near_misses_are_not(spark):
    docs = spark.createDataFrame([
        (1, "Intro text.\nReleased under the MIT License.\nMore"), (2, "the MIT campus was released"), (3, None),
        (4, "x y z " + license_scan.TEMPLATES["Apache-2.0 notice"].upper() + " and so on"),
    ], "doc_id long, text string")
    assert {(row.doc_id, row.license) for row in license_scan.find_licenses(docs).collect()} == {
        (1, "MIT"), (4, "Apache-2.0 notice")}


def test_each_licence_and_version_is_told_from_the_others(spark):
    names = list(license_scan.TEMPLATES)
    docs = spark.createDataFrame(
        [(n, f"This work is {license_scan.TEMPLATES[name]}.") for n, name in enumerate(names)]
        + [(1000, "licensed under the GNU General Public License, version 4"),
           (1001, license_scan.TEMPLATES["GPL notice"].replace("GNU", "GNU Affero"))], "doc_id long, text string")
    found = {(row.doc_id, row.license) for row in license_scan.find_licenses(docs).collect()}
    assert {"GPL-2.0", "LGPL-2.1", "ISC", "CC-BY-SA-4.0"} <= set(names)
    assert found == {*enumerate(names), (1001, "AGPL notice")}


def test_languages_and_quality_are_learned(spark):
    pick = random.Random(5)
    syllables = {"one": ["ka", "to", "mi"], "two": ["sch", "ung", "er"]}
    rows = []
    for doc_id in range(400):
        lang, good = ("one", "two")[doc_id % 2], doc_id % 3 > 0
        words = ["".join(pick.choices(syllables[lang], k=3)) for _ in range(40)]
        rows.append((doc_id, " ".join(words if good else [word.upper() + "!!" for word in words]), lang, int(good)))
    rows.append((400, "...", None, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    found = language_models.identify_languages(docs, docs.where("doc_id < 200")).collect()
    assert all(row.lang_pred == rows[row.doc_id][2] for row in found)
    scores = {row.doc_id: row.score for row in quality_model.score_quality(
        docs.drop("label"), docs.where("doc_id < 300").select("doc_id", "label")).collect()}
    assert all((scores[doc_id] >= 0.5) == bool(rows[doc_id][3]) for doc_id in range(300, 400))


def test_languages_with_many_rare_ngrams_are_learned_whole(spark):
    pick = random.Random(8)
    texts = {lang: "".join(chr(pick.randrange(0x4E00, 0x9F00)) for _ in range(160_000)) for lang in ("one", "two")}
    labelled = spark.createDataFrame([(n, text, lang) for n, (lang, text) in enumerate(texts.items())], "doc_id long, text string, lang string")
    parts = [(10 + n, texts[lang][n * 700 :][:60], lang) for n in range(40) for lang in [("one", "two")[n % 2]]]
    docs = spark.createDataFrame([*parts, parts[0]], "doc_id long, text string, lang string")
    found = language_models.identify_languages(docs, labelled, part_bytes=1 << 14).collect()
    assert sorted((row.doc_id, row.lang_pred) for row in found) == sorted((n, lang) for n, _, lang in [*parts, parts[0]])


def test_empty_tables_give_no_rows(docs):
    empty = docs.limit(0)
    for result in (
        shingle_join.near_duplicates(empty), digest_index.deduplicate(empty, empty), source_mix.mix_sources(empty),
        repeated_passages.repeated_passages(empty), language_models.identify_languages(empty, empty),
        quality_model.score_quality(empty, empty.selectExpr("doc_id", "1 AS label")), license_scan.find_licenses(empty),
    ):
        assert result.count() == 0


@pytest.mark.parametrize("pass_words", [8, 10**6])
def test_repeated_documents_each_have_a_result_in_any_number_of_passes(spark, pass_words):
    passage = "one two three four five six seven eight nine ten"
    rows = [(1, f"before {passage} after"), (1, "clean"), (1, "clean"), (None, f"{passage}."), (None, None), (2, "One, two: three FOUR")]
    benchmark = [("a", passage), ("b", f"{passage} eleven"), ("c", "three four")]
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id string, text string"), pass_words)
    assert sorted(((row.doc_id, row.n_words, row.n_hit, row["items"]) for row in found.collect()), key=str) == sorted([
        (1, 12, 10, ["a", "b", "c"]), (1, 1, 0, []), (1, 1, 0, []), (None, 10, 10, ["a", "b", "c"]), (None, 0, 0, []), (2, 4, 2, ["c"])], key=str)


def test_groups_are_compared_with_their_neighbours_first(spark):
    postings = spark.createDataFrame(
        [(7, 1, 10, 2, 10), (7, 2, 10, None, None), (8, 2, 10, None, None), (9, 3, 10, None, None)],
        "shingle long, group long, n_shingles long, next_group long, next_n_shingles long")
    assert [tuple(row) for row in shingle_join._neighbour_pairs(postings).collect()] == [(1, 2)]
