"""The corpus operators against brute force, on small invented texts with odd rows among them."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from farebox.llm import (
    common,
    exact_copies,
    fingerprints,
    fuzzy_lines,
    languages,
    ngram_join,
    packing,
    range_coder,
    repeated_passages,
    source_mix,
    token_files,
    tokens,
    toxicity,
    words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, range string, component string"
needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")


def invented_texts() -> list[str | None]:
    """Made up for the test: words from a small vocabulary, with copies, near copies and odd texts."""
    rng = np.random.default_rng(5)
    words = np.array([f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "sta", "vel", "xo", "", "é")])
    texts = [" ".join(rng.choice(words, n)) for n in (3, 40, 80, 150, 150, 400, 900)]
    near = texts[3].split()
    near[70] = "changed"
    passage = texts[5][100:900]
    return [*texts, texts[3], texts[3], " ".join(near), "start " + passage + " end", passage + "\n" + texts[1],
            None, "", "", " \n\t", "a", "\n".join([texts[1], texts[2], texts[1]]), "zz " * 3000, "ΩΣ Привет 你好"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i + 3, t, "xx", ("s1", "s2", None)[i % 3], 0, 1, "r", "c") for i, t in enumerate(invented_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, texts, empty):
    groups = collections.defaultdict(list)
    for d, t in texts.items():
        groups[t].append(d)
    got = {r["doc_id"]: r for r in exact_copies.find_copies(docs).collect()}
    assert set(got) == set(texts)
    for d, t in texts.items():
        assert (got[d]["keep_id"], got[d]["group_size"], got[d]["kept"]) == (max(groups[t]), len(groups[t]), d == max(groups[t]))
        assert got[d]["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()
    assert exact_copies.find_copies(empty).count() == 0


def test_mix_meets_targets(docs, texts, empty):
    rows = source_mix.mix_sources(docs).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {d: len(re.findall(common.WORD, t)) for d, t in texts.items()}
    taken = collections.Counter()
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[r["source"]] - r["target"]) <= 1 for r in rows)
    assert rows == source_mix.mix_sources(docs).collect() or {tuple(r) for r in rows} == {
        tuple(r) for r in source_mix.mix_sources(docs).collect()}
    repeated = source_mix.repeat_documents(docs, source_mix.mix_sources(docs))
    assert sum(len(re.findall(common.WORD, r["text"])) for r in repeated.collect()) == sum(taken.values())
    assert source_mix.mix_sources(empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, texts, empty, monkeypatch):
    sets = {}
    for d, t in texts.items():
        w = re.findall(common.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[d] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    label = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    for crowd, block in ((ngram_join.CROWD, ngram_join.BLOCK), (1, 100)):
        monkeypatch.setattr(ngram_join, "CROWD", crowd)
        monkeypatch.setattr(ngram_join, "BLOCK", block)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(docs).collect()}
        assert got == {d: (len(sets[d]), label[d]) for d in sets}
    assert ngram_join.similar_documents(empty).count() == 0


def test_isolated_near_copies_meet_in_blocks(spark, monkeypatch):
    # Made up for the test: one text with one to nine words changed, so that some copies link to none or only to others.
    rng = np.random.default_rng(3)
    base = [f"w{k}" for k in range(150)]
    rows = []
    for d in range(80):
        words = list(base)
        for k in rng.choice(150, d % 9 + 1, replace=False):
            words[k] = f"x{d}y{k}"
        rows.append((d, " ".join(words)))
    sets = {d: {tuple(t.split()[i:i + 3]) for i in range(148)} for d, t in rows}
    label = {d: d for d in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    monkeypatch.setattr(ngram_join, "CROWD", 10)
    monkeypatch.setattr(ngram_join, "BLOCK", 3000)
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == label


def test_repeated_passages_match_every_string(docs, texts, empty, monkeypatch):
    data = {d: t.encode() for d, t in texts.items()}
    n = repeated_passages.LENGTH
    seen = collections.Counter(b[i:i + n] for b in data.values() for i in range(len(b) - n + 1))
    expected = {}
    for d, b in data.items():
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - n + 1):
            if seen[b[i:i + n]] > 1:
                gone[i:i + n] = True
        expected[d] = (int(gone.sum()), bytes(np.frombuffer(b, np.uint8)[~gone]))
    for crowd in (repeated_passages.CROWD, 1):
        monkeypatch.setattr(repeated_passages, "CROWD", crowd)
        got = {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in repeated_passages.remove_passages(docs).collect()}
        assert got == expected
    assert repeated_passages.remove_passages(empty).count() == 0


def test_suffixes_are_nearly_sorted_before_whole_strings_are_compared(monkeypatch):
    rng, handed = np.random.default_rng(3), []
    data = np.tile(rng.choice(np.frombuffer(b"abcdefgh ", np.uint8), 5_000), 2)  # made up for the test
    monkeypatch.setattr(repeated_passages, "sorted", lambda items, key: handed.extend(map(key, items)) or sorted(items, key=key), raising=False)
    order, whole = repeated_passages.suffix_order(data).tolist(), data.tobytes()
    strings = [whole[i:i + repeated_passages.LENGTH] for i in order]
    assert strings == sorted(strings) and len(set(order)) == len(data)
    assert sum(a > b for a, b in itertools.pairwise(handed)) < len(handed) / 20


def test_fingerprints_estimate_similarity(docs, texts, empty):
    got = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    order = sorted(texts)
    assert sorted(got) == order
    for d, after in zip(order, order[1:] + order[:1], strict=True):
        n = len(texts[d]) // 4
        edited = texts[d][:len(texts[d]) - n] + texts[after][:n]
        assert got[d]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[d]["near_next"] == 1) == (got[d]["fingerprint"] == got[after]["fingerprint"])
    import pyarrow as pa
    a, b = ("x y " * 3 + "p q r s t u v", "x y " * 6 + "p q r s t u w")
    pairs = [collections.Counter(zip(["", *t.split()], t.split())) for t in (a, b)]
    true = sum((pairs[0] & pairs[1]).values()) / sum((pairs[0] | pairs[1]).values())
    codes = fingerprints.fingerprints(pa.array([a, b]))
    assert abs((codes[0] == codes[1]).mean() - true) < 0.2
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_repeated_lines_leave_one(docs, spark, empty):
    line = " ".join(f"word{k}" for k in range(30)) + " end"
    rows = [(1, f"{line}\nshort\n{line}"), (2, line.replace("end", "close") + "\nshort\n---"), (3, None), (4, "---\n")]
    got = {r["doc_id"]: r["text"] for r in fuzzy_lines.remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: f"{line}\nshort", 2: "---", 3: None, 4: "---\n"}
    assert fuzzy_lines.remove_repeated_lines(docs).columns == docs.columns
    assert fuzzy_lines.remove_repeated_lines(empty).count() == 0


def test_repeated_lines_match_all_pairs(spark):
    # Made up for the test: lines of many lengths, most of them with an edited copy, and short ones that repeat.
    rng = np.random.default_rng(8)
    lines = ["".join(rng.choice(list("abcdefg éß今 "), n)) for n in rng.integers(1, 200, 120)]
    for line in lines[:80]:
        at = rng.integers(0, len(line))
        lines.append(line[:at] + "ZQ"[:rng.integers(0, 3)] + line[at + rng.integers(0, 9):])
    sets = [{line.lower()[k:k + 8] for k in range(max(1, len(line) - 7))} for line in lines]
    first = list(range(len(lines)))
    for _ in lines:  # the smallest number reachable by links
        for i, j in itertools.combinations(range(len(lines)), 2):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and any(map(str.isalpha, lines[i])):
                first[i] = first[j] = min(first[i], first[j])
        if all(first[f] == f for f in first):
            break
    want = [i for i, f in enumerate(first) if f != i and any(map(str.isalpha, lines[i]))]
    got = fuzzy_lines.repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert len(want) > 30 and sorted(r["doc_id"] for r in got) == want


def test_lines_that_only_begin_alike_stay(spark):
    # Made-up lines: no spaces and one common beginning, long words with different tails, and one real near copy.
    rng = np.random.default_rng(5)
    han = ["今天的天气非常好" + "".join(map(chr, rng.integers(0x4E00, 0x9000, 40))) for _ in range(3)]
    urls = ["https://" + "".join(map(chr, rng.integers(97, 123, 60))) for _ in range(3)]
    tails = [" ".join("customer" + "".join(map(chr, rng.integers(97, 123, 20))) for _ in range(3)) for _ in range(2)]
    rows = [*han, *urls, *tails, han[0] + "了", "=" * 30]
    got = fuzzy_lines.repeated_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["line_nos"]) for r in got] == [(8, [0])]


def _count_verified(monkeypatch, module):
    """The numbers of pairs whose texts ``module`` brings together."""
    counts, verified = [], module._verified

    def counted(pairs, *args):
        counts.append(pairs.count())
        return verified(pairs, *args)

    monkeypatch.setattr(module, "_verified", counted)
    return counts


def test_lines_that_share_a_phrase_are_told_apart_without_their_texts(spark, monkeypatch):
    # Made-up lines: one common phrase, then a tail of their own.
    counts = _count_verified(monkeypatch, fuzzy_lines)
    letters = np.random.default_rng(9).integers(97, 123, (61, 250))
    phrase, *tails = ("".join(map(chr, x)) for x in letters)
    rows = list(enumerate(phrase + t[:150] for t in tails))
    assert fuzzy_lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    assert sum(counts) == 0


def test_lines_just_below_the_similarity_are_told_apart_without_their_texts(spark, monkeypatch):
    # Made-up lines: two thirds of the shingles of any two are the same.
    counts = _count_verified(monkeypatch, fuzzy_lines)
    letters = np.random.default_rng(11).integers(97, 123, (61, 320))
    phrase, *tails = ("".join(map(chr, x)) for x in letters)
    rows = list(enumerate(phrase + t[:80] for t in tails))
    assert fuzzy_lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    assert sum(counts) == 0


def test_index_without_used_documents_ranks_the_others_alike():
    rng = np.random.default_rng(12)
    index = packing.Neighbours([packing.Rest(i, rng.integers(0, 90, 50).astype(np.uint32)) for i in range(40)])
    unused = rng.random(40) < 0.5
    before, postings = [index.ranked(d) for d in np.flatnonzero(unused)], len(index.docs)
    index.keep(unused)
    assert len(index.docs) < postings
    for doc, ranked in zip(np.flatnonzero(unused), before, strict=True):
        after = index.ranked(doc)
        assert (after[unused[after]] == ranked[unused[ranked]]).all()


def test_documents_that_share_a_passage_are_told_apart_without_their_texts(spark, monkeypatch):
    # Made-up documents: half of each is one common passage. Crowded places are compared by blocks.
    counts = _count_verified(monkeypatch, ngram_join)
    numbers = np.random.default_rng(10).integers(0, 10**6, (6, 60)).astype(str)
    passage, *own = (" ".join(x) for x in numbers)
    docs = spark.createDataFrame([(i, f"{passage} {text}") for i, text in enumerate(own)], "doc_id long, text string")
    for crowd in (ngram_join.CROWD, 1):
        monkeypatch.setattr(ngram_join, "CROWD", crowd)
        got = ngram_join.similar_documents(docs, 3, 90).collect()
        assert all(r["doc_id"] == r["component_id"] for r in got)
    assert sum(counts) == 0


def test_near_copies_meet_in_crowded_bands(spark, monkeypatch):
    # Made-up lines of one common phrase and a tail of their own; every line comes twice, once with four letters changed.
    monkeypatch.setattr(fuzzy_lines, "BLOCK", 7)
    letters = np.random.default_rng(6).integers(97, 123, (151, 300))
    phrase, *tails = ("".join(map(chr, x)) for x in letters)
    rows = [phrase + t[:100] for t in tails]
    rows += [phrase + "#".join(t[k:k + 24] for k in range(0, 100, 25)) + "#" for t in tails]
    got = fuzzy_lines.repeated_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(150, 300))


def test_toxicity_finds_misspellings_and_spares_quotes(spark, docs, empty):
    # Made up for the test; "blarg" plays the insult.
    lexicon = toxicity.Lexicon([toxicity.Term("blarghead", 7.0), toxicity.Term("snork", 7.0, stem=True)], frozenset(["blargbead"]))
    rows = ["you blarghead", "you blargheed", "the blargbead shines", 'they said "blarghead" to him', "snorkish talk", "kind words", None, ""]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] >= toxicity.THRESHOLD for r in toxicity.score_toxicity(frame, lexicon).collect()}
    assert found == dict(enumerate([True, True, False, False, True, False, False, False]))
    assert toxicity.score_toxicity(docs, lexicon).count() == docs.count()
    assert toxicity.score_toxicity(empty, lexicon).count() == 0


def test_misspelt_words_of_a_stem_are_found():
    # Made-up insults: no form of "snork" is common enough to stand for all.
    forms = {"snork$": 30, "snorker$": 40, "snorking$": 30, "snor": 100, "kind$": 5}
    automaton = toxicity.Automaton(toxicity.Lexicon(toxicity._choose_terms({k: (n, 5.0) for k, n in forms.items()})))
    assert all(automaton.weight(w) == 5.0 for w in ("snork", "snorking", "snorkish"))
    assert all(0 < automaton.weight(w) < 5.0 for w in ("sbork", "snrking", "znorker"))
    assert not any(automaton.weight(w) for w in ("sbrking", "znorkish", "stork1"))


def test_rare_labels_reach_the_lexicon_sample(spark):
    # Made-up labels, one in 200 toxic.
    docs = spark.range(40_000).selectExpr("id AS doc_id", "string(id) AS text", "int(id % 200 = 0) AS toxic")
    assert toxicity.labelled_sample(docs.drop("toxic"), docs.drop("text")).where("toxic = 1").count() > 60


def test_languages_and_spans(spark, empty):
    # Two made-up languages in Latin letters and one in Cyrillic.
    a, b, c = "kanu melo tari sona " * 20, "schtruf grabsch zwolk pfitz " * 20, "привет добрый мир снова " * 20
    model = languages.learn_languages(spark.createDataFrame([(a, "aa"), (b, "bb"), (c, "cc")], "text string, lang string"))
    rows = [a[:60], b[:60], c[:60], a[:100] + b[:60], None, "", "123 !?"]
    got = {r["doc_id"]: r for r in languages.identify_languages(
        spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), model).collect()}
    assert [got[i]["lang_pred"] for i in range(7)] == ["aa", "bb", "cc", "aa", "und", "und", "und"]
    assert [s["lang"] for s in got[3]["spans"]] == ["aa", "bb"]
    assert languages.identify_languages(empty, model).count() == 0


def test_many_languages_keep_their_names(spark):
    # Made up for the test: 150 languages of one word each.
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 9)) for _ in range(150)]
    rows = [(i, f"{word} " * 9, f"l{i:03}", None, 0, 1, "", "") for i, word in enumerate(words)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = languages.identify_languages(table, languages.learn_languages(table)).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: f"l{i:03}" for i in range(150)}


@pytest.mark.parametrize("n", [1, 2047, 2048, 2049, 9000])
def test_range_coder_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 65536, n), np.zeros(n, int), np.tile(rng.integers(0, 50_000, 40), n // 40 + 1)[:n]):
        coded = range_coder.encode(ids.astype(np.uint32))
        assert (range_coder.decode(coded) == ids).all()
    damaged = bytearray(coded)
    damaged[12 + 4 * -(-n // range_coder.BLOCK)] ^= 1  # the first checksum
    with pytest.raises(ValueError, match="checksum"):
        range_coder.decode(bytes(damaged))


@needs_vocabulary
def test_new_words_are_encoded_many_at_a_time(monkeypatch):
    encoder, handed = tokens.WordEncoder(tokens.vocabulary_path()), []
    whole = tokens.WordEncoder._whole
    monkeypatch.setattr(tokens.WordEncoder, "_whole", lambda self, *args: handed.extend(args[-1]) or whole(*args))
    # Made up for the test: rare words, contractions, digits and signs.
    texts = [f"Wörd{a}ka's {b}lo'll''s x{a}-{b}!? ÀÉ{chr(97 + b)}ñ\t{a * b}" for a in range(60) for b in range(20)]
    got = encoder.encode(pa.array([*texts, None, ""]))
    assert len(handed) < 10
    want = [c.ids for c in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in got] == [*want, [], []]


@needs_vocabulary
def test_words_that_push_each_other_out_keep_their_ids(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_BITS", 3)
    encoder, rng = tokens.WordEncoder(tokens.vocabulary_path()), np.random.default_rng(2)
    # Made up for the test: short forms in odd places, signs, digits, capitals and words longer than most.
    parts = ["'", "'s", "'re", "'LL", "v", "es", "é", "Þ", "ß", " ", "\n", "\t", "12", "--", "ka", "x" * 70, "=" * 70]
    texts = ["".join(rng.choice(parts, n)) for n in rng.integers(0, 15, 2_000)]
    want = [c.ids for c in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):
        assert [x.tolist() for x in encoder.encode(pa.array(texts))] == want


@needs_vocabulary
def test_only_odd_texts_load_a_second_tokenizer():
    encoder = tokens.WordEncoder(tokens.vocabulary_path())
    encoder.encode(pa.array(["plain words, it's 12", None]))
    assert "tokenizer" not in vars(encoder)
    encoder.encode(pa.array(["Привет"]))
    assert "tokenizer" in vars(encoder)


def test_hashing_takes_little_memory():
    text = "some words of a text " * 200
    rows = pa.record_batch([pa.array([text] * 1_000)], ["text"])
    words.word_hashes(rows.column("text").slice(0, 1))
    tracemalloc.start()
    for part in tokens.small_slices(iter([rows]), "text", words.HASHED_BYTES):
        words.word_hashes(part.column("text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000, peak


def test_range_coder_refuses_ids_it_cannot_hold():
    with pytest.raises(ValueError, match="65536"):
        range_coder.encode(np.array([5, 65_536], np.uint32))


@needs_vocabulary
def test_token_files_and_packing(spark, docs, texts, empty, tmp_path):
    from tokenizers import Tokenizer
    path = tokens.vocabulary_path()
    whole = Tokenizer.from_file(path)
    ids = {d: whole.encode(texts[d], add_special_tokens=False).ids for d in sorted(texts)}
    token_files.write_token_files(docs, path, str(tmp_path / "ids"))
    got = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in token_files.token_index(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for d, x in ids.items():
        assert got[d] == (start, len(x) + 1, zlib.crc32(np.array([*x, token_files.END_ID], "<u4").tobytes()))
        start += len(x) + 1
    pieces = packing.pack_documents(docs, path).collect()
    for d, x in ids.items():
        own = sorted((r for r in pieces if r["doc_id"] == d), key=lambda r: r["start"])
        assert b"".join(r["ids"] for r in own) == np.array([*x, packing.END_ID], "<u4").tobytes()
    lengths = collections.Counter()
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == lengths[r["sequence_id"]]
        lengths[r["sequence_id"]] += r["length"]
    assert all(n <= packing.WINDOW and n & (n - 1) == 0 for n in lengths.values())
    assert packing.pack_documents(empty, path).count() == 0


@needs_vocabulary
def test_sequences_hold_related_documents_from_anywhere(spark):
    # Made-up documents on eight subjects, scattered over many partitions.
    rng = np.random.default_rng(7)
    subjects = [["".join(map(chr, rng.integers(97, 123, 6))) for _ in range(30)] for _ in range(8)]
    rows = [(i, " ".join(rng.choice(subjects[i % 8], 150))) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(20)
    held = collections.defaultdict(collections.Counter)
    for r in packing.pack_documents(frame, tokens.vocabulary_path()).collect():
        held[r["sequence_id"]][r["doc_id"] % 8] += r["length"]
    assert sum(max(c.values()) for c in held.values()) > 0.8 * sum(sum(c.values()) for c in held.values())
