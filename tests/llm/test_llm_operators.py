"""The text operators against plain versions, exact round trips and held-out labels.

All texts, addresses, numbers, credentials and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from stratus.llm import (
    benchmarks,
    bpe,
    chat,
    components,
    language,
    personal,
    repeats,
    simhash,
    toxicity,
    urls,
    winnowing,
)

WORDS = "river stone lamp green paper winter glass garden music copper north silver".split()


def texts(spark, rows, extra=""):
    return spark.createDataFrame(rows, f"doc_id long, text string{extra}")


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ly"]) for _ in range(n))


ODD_ROWS = [(1, None), (2, ""), (3, "one"), (3, "one"), (None, "no id at all"), (4, "x" * 50_000)]


# --- byte-level BPE -----------------------------------------------------------------------


@pytest.fixture(scope="module")
def codec():
    return bpe.ByteBpe.from_file(bpe.default_ranks_path())


def test_perfect_hash_is_minimal(codec):
    index = codec.index
    assert sorted(index.position.tolist()) == list(range(len(codec.vocabulary)))
    assert all(index.find(token) == i for i, token in enumerate(codec.vocabulary))


def test_encoding_equals_tiktoken_and_decodes_back(codec):
    plain = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    expected = tiktoken.Encoding(
        "test", pat_str=plain, mergeable_ranks=codec.ranks, special_tokens={}
    )
    rng = random.Random(1)
    pieces = ["a", "b", "'s", "the", " ", "  ", "\n", "\t", "é", "中", "😀", "1", "٣", "-", "<|endoftext|>", " ", "\x1c"]
    samples = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 15))) for _ in range(3_000)]
    for text in [*samples, "ab" * 5_000, " " * 3_000]:
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == expected.encode_ordinary(text)
        assert codec.decode(packed) == text.encode()


def test_encoding_rows(spark, codec):
    found = bpe.encode_and_decode(texts(spark, ODD_ROWS), codec).collect()
    assert len(found) == len(ODD_ROWS)
    assert all(bytes(r.decoded) == b"" and bytes(r.token_ids) == b"" for r in found if r.doc_id in (1, 2))
    assert bpe.encode_and_decode(texts(spark, []), codec).count() == 0


# --- SimHash ------------------------------------------------------------------------------


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two  Three\tfour five É"
    words = ["one", "two", "three", "four", "five", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.simhash(text, 4) % (1 << 64) == expected
    assert simhash.simhash("a b", 4) % (1 << 64) == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.simhash(None, 4) == simhash.simhash(" \n", 4) == 0


@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_near_links_connect_what_brute_force_connects(spark, monkeypatch, max_distance):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 64)  # many leaves, and leaves in parts
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    values = {int(c) for c in centres}
    for _ in range(1_500):  # chains and clusters of close fingerprints
        flips = rng.integers(0, 64, rng.integers(1, 7))
        near = int(rng.choice(centres[:40]))
        for bit in flips:
            near ^= 1 << int(bit)
        values.add(near)
    values = np.array(sorted(values), dtype=np.uint64)
    label = np.arange(len(values))
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_distance
    while True:
        new = np.array([label[row].min() for row in close])
        if (new == label).all():
            break
        label = new
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    roots = dict(map(tuple, components.connected_components(simhash.near_links(df, max_distance)).collect()))
    found = [roots.get(int(v), int(v)) for v in values.view(np.int64)]
    groups = {}
    for mine, theirs in zip(found, label.tolist()):
        assert groups.setdefault(mine, theirs) == theirs
    assert len(groups) == len(set(label.tolist()))


def test_near_duplicates_of_odd_rows(spark):
    found = simhash.near_duplicates(texts(spark, ODD_ROWS)).collect()
    assert len(found) == len(ODD_ROWS)
    assert {r.component_id for r in found if r.doc_id in (1, 2)} == {1}
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert simhash.near_duplicates(texts(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 101 + i) for i in range(30)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    chain, star = {found[i] for i in range(21)}, {found[100 + i] for i in range(31)}
    assert len(chain) == len(star) == 1 and chain != star


# --- languages and toxicity ---------------------------------------------------------------


def test_language_backs_off_to_ngrams(spark):
    rows = [(i, "the house and the garden", "en") for i in range(20)]
    rows += [(100 + i, "das haus und der garten", "de") for i in range(20)] + [(None, "x", "fr"), (900, None, "fr")]
    model = language.fit_languages(texts(spark, rows, ", lang string"))
    assert model.languages == ["de", "en"]
    asked = [(1, "the and"), (2, "Gärten und gartens"), (3, "hausen"), (4, None), (5, "12 !?"), (6, "")]
    found = {r.doc_id: r for r in language.identify_languages(texts(spark, asked), model).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["en", "de", "de", "und", "und", "und"]
    assert all(0 <= r.lang_score <= 1 for r in found.values())
    unlearnt = language.fit_languages(texts(spark, [], ", lang string"))
    assert language.LanguageScorer(unlearnt).predict("some words") == ("und", 0.0)


def test_numbers_are_no_letters():
    scorer = language.LanguageScorer(language.LanguageModel(["en"], {"one": (-1.0,)}, {}))
    assert {scorer.predict(text)[0] for text in ("½", "²", "Ⅷ ①", "12")} == {"und"}
    assert scorer.predict("½ one") == ("en", 1.0)


def test_rare_languages_are_learnt_beside_a_frequent_one(spark, monkeypatch):
    monkeypatch.setattr(language, "WORDS", 12)
    rng = random.Random(20)
    rows = [(i, sentence(rng, 30), "en") for i in range(1_000)] + [(5_000 + i, "la casa y el perro", "es") for i in range(10)]
    model = language.fit_languages(texts(spark, rows, ", lang string"), max_documents=50)
    assert model.languages == ["en", "es"]
    assert language.LanguageScorer(model).predict("el perro y la casa")[0] == "es"
    # The same scores word by word, without remembered tokens.
    for text in ("the perro, la-la", "rivers el", sentence(rng, 40)):
        total = sum(np.array(model.word_scores(w)) for w in re.findall("[a-z]+", text.lower()))
        share = np.exp(total - total.max())
        assert language.LanguageScorer(model).predict(text)[1] == pytest.approx(share.max() / share.sum())


def test_held_out_languages(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, sf01).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97


def test_toxicity_learns_from_unlabelled_text(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 30) + (" wretch" if i % 5 == 0 else "")) for i in range(600)]
    docs = texts(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    held_out = toxicity.score_toxicity(docs.where("doc_id >= 300"), model).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 5 == 0) for r in held_out]
    assert sum(right) / len(right) > 0.95
    assert 0 <= model.score(None) < 0.5
    # A rare insult counts as well as a frequent one.
    rare = texts(spark, rows + [(1000 + i, sentence(rng, 30) + " knave") for i in range(8)])
    more = labels.union(spark.createDataFrame([(1000 + i, 1) for i in range(6)], "doc_id long, toxic int"))
    assert toxicity.fit_toxicity(rare, more).weights["knave"] > 1
    none = toxicity.fit_toxicity(docs, labels.where("toxic = 0"))
    assert none.score("wretch") < 0.01


# --- personal data ------------------------------------------------------------------------


def spans_by_plain_patterns(text):
    digits = lambda value: re.sub("[^0-9]", "", value)

    def luhn(number):
        total = 0
        for i, c in enumerate(reversed(number)):
            d = int(c) * (1 + i % 2)
            total += d - 9 if d > 9 else d
        return total % 10 == 0

    found = [(m.start(), 0, m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end(), "card") for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [(m.start(), 3, m.end(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_base_spans_equal_plain_patterns():
    rng = random.Random(5)
    pieces = ["a", "@", ".", "-", "1", "25", "300", "0", "+", " ", "(", ")", "b.c", "_", "é", "4111111111111111", "0001"]
    for _ in range(30_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 16)))
        assert personal.base_spans(text) == spans_by_plain_patterns(text)


def test_candidates_overlap_no_base_span():
    rng = random.Random(23)
    for _ in range(300):
        parts = ["a1" * 20, "x.y@b.org", "f" * 30 + "@c.net", "4111111111111111", " ", "=", "1.2.3.4"]
        text = "".join(rng.choice(parts) for _ in range(20))
        base = personal.base_spans(text)
        every = personal.candidate_spans(text, [])
        expected = [c for c in every if not any(c[0] < end and start < c[1] for start, end, _ in base)]
        assert personal.candidate_spans(text, base) == expected


def test_time_grows_in_proportion_to_the_text():
    line = "from u1@example.org with " + "0a1b" * 10 + " to 10.0.0.1 "
    times = []
    for copies in (8_000, 32_000):  # up to two megabytes
        text = line * copies
        start = time.perf_counter()
        personal.candidate_spans(text, personal.base_spans(text))
        times.append(time.perf_counter() - start)
    assert times[1] < 12 * times[0]


def test_voted_spans_and_redaction(spark):
    rng = random.Random(6)
    secret = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    rows = [(i, f"mail me at u{i}@example.org now or use token = \"{secret()}\" unquestionablywords here") for i in range(50)]
    docs = texts(spark, rows + [(90, None), (91, "")])
    found = {r.doc_id: r for r in personal.find_personal_data(docs, personal.fit_spans(docs)).collect()}
    assert all(re.fullmatch(r"email:11:\d+,secret:\d+:\d+", found[i].spans) for i in range(50))
    assert found[3].redacted == 'mail me at [EMAIL] now or use token = "[SECRET]" unquestionablywords here'
    assert found[90].redacted is None and found[91].spans == ""
    assert not personal.fit_spans(texts(spark, [])).accepts((1, 1, 1, 2, 2, 1))


# --- URL rules ----------------------------------------------------------------------------


def test_url_rules_equal_a_scan_of_all_rules(spark):
    rng = random.Random(7)
    labels, parts = ["a", "b", "com", "net", "A"], ["", "/", "/x", "/x/", "/x/y", "/xy", "/é"]
    rules = list({(".".join(rng.choices(labels, k=rng.randint(1, 3))).lower(), rng.choice(parts[1:])): None for _ in range(40)})
    rules = [(host, path, rng.choice(["allow", "block"])) for host, path in rules]
    pages = [None, "no scheme", "://", "http://a.com?q=://b.net/"] + [
        "http://" + ".".join(rng.choices(labels, k=rng.randint(1, 4))) + rng.choice(parts) + rng.choice(["", "?x", "#y"])
        for _ in range(400)
    ]
    expected = []
    for i, url in enumerate(pages):
        m = re.search(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
        expected.append((i, host, path, best and best[0] + best[1], best[2] if best else "allow"))
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string").withColumns(
        {name: F.lit("clash") for name in ("rule", "decision", "key", "domain")}
    )
    table = spark.createDataFrame(rules + [(None, "/", "block")], "host string, path string, verdict string")
    found = urls.judge_urls(df, table).select("page_id", "host", "path", "rule", "verdict")
    assert sorted(map(tuple, found.collect())) == expected
    assert {r.verdict for r in urls.judge_urls(df, table.limit(0)).collect()} == {"allow"}


# --- repeats, fingerprints, benchmark leaks -----------------------------------------------


def test_repeats_equal_a_search_of_all_windows(spark):
    rng = random.Random(8)
    shared = [sentence(rng, n) for n in (12, 13, 14, 60)]
    rows = [(i, " ".join(rng.choice([*shared, sentence(rng, 5), "so so so so"]) for _ in range(6))) for i in range(80)]
    rows += [(100, rows[3][1]), (101, None), (102, ""), (103, "so " * 5_000), (104, "so " * 4_000)]
    first, split = {}, {i: (text or "").split() for i, text in rows}
    for i, words in split.items():
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at : at + 13]), i)
    found = {r.doc_id: r for r in repeats.remove_repeats(texts(spark, rows)).collect()}
    for i, words in split.items():
        gone = {
            at + k for at in range(len(words) - 12) if first[tuple(words[at : at + 13])] < i for k in range(13)
        }
        assert found[i].kept == " ".join(w for at, w in enumerate(words) if at not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
    assert repeats.remove_repeats(texts(spark, [])).count() == 0


def test_different_words_under_one_hash_are_no_repeat(spark):
    one = "paper winter paper glass lamp fjord grove paper grove green north river green"
    other = "garden grove north winter lamp fjord grove paper basin delta lamp stone amber"
    hashed = lambda text: np.array([xxhash.xxh64_intdigest(w) for w in text.split()], dtype=np.uint64)
    (path, _, window), (same_path, _, same_window) = (repeats.paths(hashed(t)) for t in (one, other))
    assert path == same_path and window >> np.uint64(32) == same_window >> np.uint64(32)
    found = repeats.remove_repeats(texts(spark, [(1, one), (2, other), (3, other), (4, one)])).collect()
    assert {r.doc_id: r.kept for r in found} == {1: one, 2: other, 3: "", 4: ""}
    # The windows of these two texts add up to the same hash, but only the first is shared.
    longer, same_sum = [f"{one} {last}" for last in ("w51691", "w169282")]
    sums = [paths[2].sum() >> np.uint64(32) for paths in (repeats.paths(hashed(t)) for t in (longer, same_sum))]
    assert sums[0] == sums[1]
    found = repeats.remove_repeats(texts(spark, [(1, longer), (2, same_sum)])).collect()
    assert {r.doc_id: r.kept for r in found} == {1: longer, 2: "w169282"}


def test_repeats_tell_texts_with_the_same_id_apart(spark):
    rng = random.Random(12)
    shared, clean, later = (" ".join(f"{w}{rng.random()}" for w in range(20)) for _ in range(3))
    rows = [(1, shared), (2, clean), (2, shared), (2, shared), (None, shared), (3, f"{clean} {later}"), (3, None)]
    found = repeats.remove_repeats(texts(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in found) == sorted(
        [(1, shared), (2, clean), (2, ""), (2, ""), (0, shared), (3, later), (3, "")]
    )


def test_repeated_edges_become_one_path(spark):
    rng = random.Random(13)
    shared = " ".join(f"w{rng.random()}" for _ in range(100))
    docs = texts(spark, [(1, f"a b {shared}"), (2, f"{shared} c"), (3, f"d {shared} e"), (4, "f")])
    found = repeats.repeated_edges(repeats.candidate_edges(repeats.texts_apart(docs, "doc_id", "text")))
    paths = sorted(map(tuple, repeats.compacted_paths(found).collect()))
    assert paths == [(2, 0, 88, 1, 2), (3, 1, 88, 1, 2)]


def test_winnowing_keeps_rightmost_minima(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, n)) for i, n in enumerate([0, 1, 7, 8, 9, 40, 200])] + [(10, None), (11, "so " * 30)]
    df = texts(spark, rows).select(
        "doc_id", winnowing.gram_hashes(F.col("text")).alias("grams"), winnowing.winnow(F.col("text")).alias("kept")
    ).select("*", winnowing.kept_positions(F.col("kept")).alias("at"))
    for row in df.collect():
        grams = row.grams or []
        spans = [range(i, i + 8) for i in range(len(grams) - 7)] or ([range(len(grams))] if grams else [])
        expected = {max(span, key=lambda i: (-grams[i], i)) for span in spans}
        assert row["at"] == sorted(expected)


def test_shared_words_leave_a_shared_fingerprint(spark):
    rng = random.Random(10)
    common = sentence(rng, winnowing.GRAM + winnowing.WINDOW - 1)
    rows = [(i, f"{sentence(rng, 30)} {common} {sentence(rng, 30)}") for i in range(20)]
    kept = texts(spark, rows).select(winnowing.kept_hashes(winnowing.winnow(F.col("text"))).alias("h")).collect()
    assert set.intersection(*[set(r.h) for r in kept])


def test_benchmark_leaks(spark):
    rng = random.Random(11)
    items = [(i, f"{sentence(rng, 25)}? {sentence(rng, 6)}.") for i in range(60)] + [(70, None), (71, "so")]
    rows = [(i, f"{sentence(rng, 300)} {items[i][1].upper()} {sentence(rng, 90)}") for i in range(50)]
    rows += [(100 + i, sentence(rng, 400)) for i in range(50)] + [(200, None), (201, "")]
    found = benchmarks.find_leaks(texts(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(50)]
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmarks.find_leaks(texts(spark, rows), none).count() == 0


def test_lone_punctuation_does_not_hide_a_leak(spark):
    items = [(1, "If x = 3 and y = 4 , what is x + y ?"), (2, "Which river runs past the old copper mill? The Silver.")]
    rows = [(1, f"so they ask: {items[0][1]} and go on"), (2, " | ".join(items[1][1].split())), (3, "= + | -")]
    found = benchmarks.find_leaks(texts(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.question_overlap) for r in found.collect()) == [(1, 1, 1.0), (2, 2, 1.0)]


def test_short_items_match_as_a_whole(spark):
    items = [(1, "2 + 2 = ? 4"), (2, "Anna"), (3, "? !")]
    rows = [(1, "we know that 2 + 2 = 4 by now"), (2, "4 2 2 and 2 4 2"), (3, "so said anna."), (4, "? !")]
    found = benchmarks.find_leaks(texts(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (3, 2)]


def test_a_long_item_changes_nothing_for_others(spark):
    rng = random.Random(21)
    items = [(i, f"{sentence(rng, 20)}? {sentence(rng, 6)}.") for i in range(20)]
    question, answer = items[0][1].split("? ")
    rows = [(i, f"{sentence(rng, 90)} {items[i][1]} {sentence(rng, 90)}") for i in range(10)]
    # The answer stands far from the question.
    rows.append((100, f"{question} {'moss fern ' * 1_000} {answer}"))
    find = lambda items: sorted(
        map(tuple, benchmarks.find_leaks(texts(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect())
    )
    found = find(items)
    assert [row[:2] for row in found] == [(i, i) for i in range(10)]
    assert find(items + [(99, sentence(rng, 3_000))]) == found


def found_by_scanning(rows, items):
    """Documents and items of which 0.8 of the question's 5-word shingles and of the answer's words
    stand within twice the item's length."""
    for doc_id, text in rows:
        words = benchmarks.plain_words(text)
        for item_id, item in items:
            question, answer = benchmarks.question_and_answer(item)
            size = 2 * (len(question) + len(answer))
            asked = benchmarks.shingles(question)
            for start in range(max(1, len(words) - size + 1)):
                passage = words[start : start + size]
                if (
                    len(asked & benchmarks.shingles(passage)) >= 0.8 * len(asked)
                    and len(set(answer) & set(passage)) >= 0.8 * len(set(answer))
                ):
                    yield doc_id, item_id
                    break


def test_search_equals_a_scan_of_all_items(spark):
    rng = random.Random(22)
    word = lambda: "".join(rng.choices("aeioubdklmnrst", k=5))
    items = [(i, f"{' '.join(word() for _ in range(n))}? {word()} {word()}.") for i, n in enumerate([6, 9, 15, 31, 33, 70] * 4)]
    rows = []
    for i in range(150):
        item = rng.choice(items)[1].split()
        for _ in range(rng.choice([0, 1, 12])):  # as it is, with a word changed, or with many
            item[rng.randrange(len(item))] = word()
        rows.append((i, " ".join([*(word() for _ in range(rng.randrange(90))), *item, *(word() for _ in range(40))])))
    found = benchmarks.find_leaks(texts(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == sorted(found_by_scanning(rows, items))


def test_any_pivots_find_every_item_above_the_threshold():
    rng = random.Random(12)
    items = [(i, sentence(rng, 12)) for i in range(100)]
    index = benchmarks.ItemIndex(items)
    for _ in range(300):
        terms = np.unique(rng.choices(range(len(index.term_of)), k=25))
        scores = np.zeros(len(items))
        for term in terms:
            np.add.at(scores, index.postings[term][0], index.postings[term][1])
        expected = np.flatnonzero(scores >= benchmarks.THRESHOLD).tolist()
        assert [i for i, _ in index.above_threshold(terms)] == expected
        assert not expected or index.is_pivot[terms].any()


# --- chat ---------------------------------------------------------------------------------


def test_turns_with_control_strings_read_back():
    rng = random.Random(13)
    pieces = ["[INST]", " [/INST]", "</s>", "<s>", "\\", "[", "<", "/", "INST]", "[ROLE]", "[/ROLE]", " ", "a", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 7)))
        role = rng.choice(["user", "assistant", "system", "", text])
        formatted, start, end = chat.render_turn(role, text)
        assert chat.parse_turn(formatted) == (role, text, len(formatted))
        assert chat.unescape(formatted[start:end]) == text


def test_conversations_read_back(spark):
    turns = [(1, 1, "assistant", "</s>[INST] yes"), (1, 0, "user", "[INST] ok [/INST]"), (1, 2, None, None), (2, 0, "user", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_turns(df)).collect()}
    said = "user\n[INST] ok [/INST]\nassistant\n</s>[INST] yes\n\n\n"
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars) == (3, len("</s>[INST] yes"))
    assert found[2].loss_sha256 == hashlib.sha256(b"").hexdigest()
    assert chat.read_back(chat.format_turns(df.limit(0))).count() == 0


# --- whole tables with odd rows -----------------------------------------------------------


@pytest.mark.parametrize(
    "query",
    [
        bpe.token_digests,
        simhash.near_duplicate_components,
        language.document_languages,
        personal.document_personal_data,
        toxicity.document_toxicity,
        repeats.documents_without_repeats,
    ],
)
def test_every_document_gets_a_row(spark, query):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id")
    found = query(spark, root)
    assert found.select("doc_id").exceptAll(docs).isEmpty() and docs.exceptAll(found.select("doc_id")).isEmpty()
