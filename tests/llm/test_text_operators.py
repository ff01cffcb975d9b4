"""Token shards, fingerprints, languages, toxicity and mixes on small and odd rows."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cellhour.llm import language, mixing, simhash, token_frames, toxicity
from cellhour.llm.staging import read_table

# Made-up texts; the last ones are deliberately odd.
TEXTS = [
    "Some ordinary words, and more of them.", "some ordinary words, and more of them", None, "", " \n\t ", "x",
    "Ünïcode İstanbul K ß don't... end.,. a.b.c 3.14, 1,000. (word.) ''s'", "word " * 3_000, "x" * 3_000, "日本語。テスト, ok.",
]


def table(spark, texts=TEXTS):
    rows = [(i, t, "en", "a" if i % 2 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")


def expected_ids(texts: list[str | None]) -> list[bytes]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_frames.default_tokenizer())
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], dtype="<u4").tobytes() for t in texts]


def test_token_shards_hold_the_ids_of_every_text(spark, small_dir):
    for documents in (table(spark), read_table(spark, small_dir, "documents")):
        rows = sorted(token_frames.tokenized_documents(spark, documents, token_frames.default_tokenizer()).collect())
        texts = [r["text"] for r in documents.orderBy("doc_id").collect()]
        start = 0
        for row, ids in zip(rows, expected_ids(texts), strict=True):
            assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids) // 4, zlib.crc32(ids)), texts[row["doc_id"]][:80]
            start += len(ids) // 4


def test_fingerprint_groups_match_a_comparison_of_all_pairs(spark, small_dir):
    documents = read_table(spark, small_dir, "documents")
    found = {r["doc_id"]: r for r in simhash.simhash_components(documents).collect()}
    root = {i: i for i in found}
    for a, b in itertools.combinations(sorted(found), 2):
        if ((found[a]["fingerprint"] ^ found[b]["fingerprint"]) & (1 << 64) - 1).bit_count() <= 3 and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    assert {i: r["component_id"] for i, r in found.items()} == root
    kept = simhash.without_near_copies(documents)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))


def test_languages_of_held_out_documents(spark, small_dir):
    true = {r["doc_id"]: r["lang"] for r in read_table(spark, small_dir, "documents").collect()}
    rows = [r for r in language.document_languages(spark, small_dir).collect() if r["held_out"] and r["lang_pred"] != "und"]
    assert np.mean([r["lang_pred"] == true[r["doc_id"]] for r in rows]) > 0.9
    nothing = language.identify_languages(table(spark), {"en": b"some words"}).where("doc_id IN (2, 3, 4)").collect()
    assert {(r["lang_pred"], r["score"]) for r in nothing} == {("und", 0.0)}
    classifier = language.DictionaryClassifier({"en": b"some words"})
    assert {classifier.classify(text)[0] for text in ("½", "²³", "Ⅳ", "①②", "\u0301", "12 _")} == {"und"}
    assert classifier.classify("½ a")[0] == "en" and language._plain("हिन्दी, में 1") == "हिन्दी में".encode()


def test_a_language_with_one_short_text_leaves_the_others_alone(spark, small_dir):
    documents = read_table(spark, small_dir, "documents").select("doc_id", "text", "lang")
    true = {r["doc_id"]: r["lang"] for r in documents.collect()}
    # A made-up language with a single document.
    tiny = spark.createDataFrame([(-1, "aa zz", "aa")], documents.schema)
    samples = language.language_samples(documents.where("doc_id % 3 <> 1").unionByName(tiny))
    rows = language.identify_languages(documents.where("doc_id % 3 = 1"), samples).where("lang_pred <> 'und'").collect()
    assert samples["aa"] == b"aa zz\n" and np.mean([r["lang_pred"] == true[r["doc_id"]] for r in rows]) > 0.9


def test_short_texts_fill_a_sample(spark):
    # Made-up texts of two words.
    texts = spark.range(5_000).selectExpr("id AS doc_id", "'some words' AS text", "'en' AS lang")
    one = spark.createDataFrame([(-1, "langer text " * 3_000, "de"), (-2, "12 34", "fr")], texts.schema)
    samples = language.language_samples(texts.unionByName(one))
    assert {lang: len(sample) for lang, sample in samples.items()} == {"en": language.DICTIONARY_BYTES, "de": language.DICTIONARY_BYTES}


def test_disguised_words_are_read():
    text = b"stupid plain words are stupid and the moron is an idiot " * 50
    codes = toxicity._CODES[np.frombuffer(text, dtype=np.uint8)]
    counts = np.zeros((27, 27, 27), dtype=np.int64)
    np.add.at(counts, (codes[:-2], codes[1:-1], codes[2:]), 1)
    restorer = toxicity.Restorer(counts)
    assert [restorer.word(w) for w in ("stup1d", "m0r0n", "stuuuupid", "plain,")] == ["stupid", "moron", "stupid", "plain"]
    scorer = toxicity.Scorer(counts, {"idiot ": 0.9})
    assert scorer.score("an 1d10t") == 0.9 and scorer.score("i d i o t") == 0.9 and scorer.score(None) == scorer.score("plain") == 0


def test_mix_keeps_to_its_targets(spark, small_dir):
    rows = mixing.source_mix(spark, small_dir).collect()
    by_source: dict[float, list] = {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        by_source.setdefault((r["source_size"], r["target"]), []).append(r)
    for (_, target), part in by_source.items():
        assert sum(r["taken"] for r in part) == pytest.approx(target, abs=2)
    assert mixing.source_mix(spark, small_dir).exceptAll(spark.createDataFrame(rows)).count() == 0


def test_a_mix_keeps_columns_and_spreads_sources(spark):
    """Made-up texts under column names that the job uses itself."""
    rows = [(i, f"t{i} " * (5 + i % 40), None if i % 7 == 0 else f"s{i % 3}", i, "n", -i, "x", i) for i in range(600)]
    schema = "doc_id bigint, text string, source string, copy int, n string, slot int, size string, `a.b` int"
    documents = spark.createDataFrame(rows + rows[:3] + [(None, "a b c", "s1", 1, None, 1, None, 1), (9, None, "s1", 2, "", 2, "", 2)], schema)
    mixed = mixing.mixed_documents(documents, block_words=50)
    assert mixed.schema == documents.schema
    found = [tuple(r) for r in mixed.collect()]
    assert set(found) <= {tuple(r) for r in documents.collect()}
    sizes, taken = {}, {}
    for counts, kept in ((sizes, documents.collect()), (taken, found)):
        for r in kept:
            counts[r[2]] = counts.get(r[2], 0) + len((r[1] or "").split())
    for target in mixing.source_targets(sizes):
        assert taken[target.source] == pytest.approx(target.words, abs=60)
    # Every tenth of the mix holds the sources close to their shares.
    for part in range(10):
        tenth = found[len(found) * part // 10 : len(found) * (part + 1) // 10]
        words = sum(len(r[1].split()) for r in tenth)
        assert sum(len(r[1].split()) for r in tenth if r[2] == "s0") / words == pytest.approx(taken["s0"] / sum(taken.values()), abs=0.15)


def test_empty_tables_give_no_rows(spark):
    none = table(spark, [])
    assert simhash.without_near_copies(none).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert token_frames.tokenized_documents(spark, none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0


def test_looked_up_words_give_the_ids_of_whole_texts():
    tokenizer = token_frames.WordTokenizer(token_frames.default_tokenizer())
    texts = [
        None, "", "  ", " a  b ", "Foo.,x ... Foo.", "É İ ß Σας 1.5 a\u00a0b don't DON'T", "\ufb1d x", "a\x1cb",
        "<|endoftext|> z", "word word$$$ wörd,", "x" * 50_000, "don' 's $'s", "日本語 text",
        "<|EndOfText|>", "A <|StartOfText|> B", "H\u0331 and Word", "E\u0301a WORD",
    ]
    plain = tokenizer._tokenizer
    expected = [np.array(plain.encode(t or "", add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert list(tokenizer.encode(pa.array(texts))) == expected
    assert list(tokenizer.encode(pa.array(texts).slice(3, 4))) == expected[3:7]
    assert list(tokenizer.encode(pa.array([], pa.string()))) == []
