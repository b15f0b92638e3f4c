"""Text operators on small tables built here, with odd rows, against brute-force versions."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tessera.llm import bytepair, digests, grading, idstore, lmscore, packing, repeats, simhash, toxicity
from tessera.llm.hashing import is_held_out
from tessera.llm.ordering import NO_ID
from tessera.llm.pieces import PieceEncoder
from tessera.llm.suffixes import suffix_order
from tessera.llm.textbatch import byte_values, span_hasher
from tessera.operators.workdir import fresh_dir

SCHEMA = "doc_id long, text string, tie string, id int, row int, spans int, range int"  # names that operators use inside


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Invented texts: null ids and texts, no words, copies, near-copies, repeated rows and ids, one very long text."""
    rnd = random.Random(4)
    words = ["".join(rnd.choice("aeiourstln") for _ in range(rnd.randint(1, 9))) for _ in range(300)] + ["l'été", "東京", "a b", "!?"]
    out = []
    for k in range(90):
        text = "".join(rnd.choice(words) + rnd.choice([" ", " ", "  ", "\n", ", ", " 12.5 "]) for _ in range(rnd.randint(1, 120)))
        out.append((k, text))
    passage = " ".join(words[:40])
    out += [(k, out[k][1] + passage + out[k + 1][1]) for k in range(20, 30)]
    out += [(100 + k, out[k][1]) for k in range(12)]
    out += [(120 + k, out[k][1].replace("a", "b", 1)) for k in range(12)]
    out += [(5, out[5][1]), (5, "other text, same id"), (None, "no id"), (None, None), (140, None), (141, ""), (142, " \n "),
            (143, "xy" * 150), (144, " ".join(rnd.choice(words) for _ in range(9000)))]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2, 3, 4) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _removed(rows, length):
    seen, done = set(), {}
    for key in sorted({(NO_ID if i is None else i, tie, t) for i, tie, t in rows}):
        data = key[2].encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if data[at:at + length] in seen:
                gone[at:at + length] = True
            seen.add(data[at:at + length])
        done[key] = int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone])
    return Counter((i, *done[(NO_ID if i is None else i, tie, t)]) for i, tie, t in rows)


def test_suffix_order_is_the_sorted_order():
    rnd = np.random.default_rng(3)
    for letters in (1, 2, 5, 200):
        text = np.r_[rnd.integers(1, letters + 1, 400), 0].astype(np.uint16)
        order = suffix_order(text, span_hasher(text, byte_values(1)), len(text))
        assert order.tolist() == sorted(range(len(text)), key=lambda k: text[k:].tolist())


@pytest.mark.parametrize("crowded", [20_000, 2])
def test_repeats_match_brute_force(docs, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    texts = [tuple(r) for r in repeats.texts_of(docs).select("doc_id", "tie", "text").collect()]
    found = repeats.without_repeats(docs, 30).collect()
    assert Counter((r.doc_id, r.n_removed, bytes(r.kept)) for r in found) == _removed(texts, 30)
    cut = repeats.trimmed(docs, 30)
    assert cut.columns == docs.columns
    kept = Counter((r.doc_id, bytes(r.kept).decode(errors="ignore")) for r in found)
    assert Counter((r.doc_id, r.text or "") for r in cut.collect()) == kept


def test_fingerprint_edits(docs, rows):
    found = digests.edit_report(docs).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in rows)
    by_id = {r.doc_id: r for r in found}
    assert by_id[100].fingerprint == by_id[0].fingerprint and by_id[141].fingerprint == by_id[140].fingerprint
    ordered = {i: t or "" for i, t in rows}
    text, after = ordered[50], ordered[51]
    quarter = len(text) // 4
    edited = text[:len(text) - quarter] + after[:quarter]
    assert by_id[50].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert np.mean([r.near_edited for r in found]) > np.mean([r.near_next for r in found]) + 0.1
    assert Counter(r.fingerprint for r in digests.fingerprint(docs).collect()) == Counter(r.fingerprint for r in found)


def test_byte_pairs_round_trip_across_chunks(docs, rows):
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    plain = bytepair.rank_encoder(ranks).merge.encode_ordinary
    want = Counter((i, tuple(plain(t or "")), (t or "").encode()) for i, t in rows)
    for chunk, overlap in ((1 << 16, 1 << 10), (150, 40), (60, 1)):
        coded = bytepair.encode_documents(docs, ranks, chunk_chars=chunk, overlap_chars=overlap)
        found = bytepair.decode_documents(coded, ranks).collect()
        assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in found) == want


def test_packing_places_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    found = packing.packed_documents(docs, _tokenizer("byte_bpe_50k.json"), 2, 64, keep_ids=True).collect()
    want = Counter((i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])) for i, t in rows)
    assert sum(r.length for r in found) == sum(len(ids) * n for (_, ids), n in want.items())
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in found)
    single = Counter((r.doc_id, tuple(r.ids)) for r in found if r.ids[-1] == 2 and r.start == 0)
    assert single == Counter({k: n for k, n in want.items() if len(k[1]) <= 64})
    ends = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert len(ends) <= 1.03 * sum(ends.values()) / 64 + 1


def test_near_duplicates_match_brute_force(docs):
    found = simhash.near_duplicates(docs).toPandas()
    codes = np.unique(found["fingerprint"]).view(np.uint64)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
    labels = np.arange(len(codes))
    while (new := np.array([labels[n].min() for n in near])).tolist() != labels.tolist():
        labels = new
    found["set"] = found["fingerprint"].map(dict(zip(codes.view(np.int64).tolist(), labels.tolist())))
    lowest = found["set"].map(found.groupby("set")["doc_id"].min())
    assert (lowest.fillna(-1) == found["component_id"].fillna(-1)).all()
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == found["set"].nunique()


def test_id_store_returns_what_was_written(spark, docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(_tokenizer("word_bpe_49k.json"))
    path = fresh_dir(spark, "test-ids")
    idstore.write_store(docs, path, _tokenizer("word_bpe_49k.json"), 2)
    found = sorted(idstore.read_ids(spark, path, idstore.document_keys(docs)).collect(), key=lambda r: r.start)
    ids = [(NO_ID if i is None else i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows]
    assert Counter((r.key, r.n_tokens, r.ids_crc32) for r in found) == Counter(
        (i, len(t), zlib.crc32(np.array(t, "<u4").tobytes())) for i, t in ids)
    assert [r.key for r in found] == sorted(i for i, _ in ids)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert idstore.find(spark, path, spark.range(10**6, 10**6 + 500).selectExpr("id as key", "0 as copy")).count() == 0


def test_pieces_with_letters_that_lower_case_splits():
    """The lower case of a capital I with dot ends in a combining mark, which is no letter."""
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = PieceEncoder(_tokenizer(name))
        for text in ("İstanbul", "in İzmir, DİYARBAKIR.", "Iğdır Élan"):
            assert encoder.encode(text) == encoder.whole(text)


def test_common_texts_are_split_into_words(monkeypatch):
    """Random text, made up for the test, of all characters up to U+017F; the common ones never reach the whole tokenizer."""
    rng = np.random.default_rng(4)
    encoder = PieceEncoder(_tokenizer("word_bpe_49k.json"))
    common = [chr(c) for c in (9, 10, 13, *range(32, 127), *range(161, 384)) if c not in (0xAD, 0x130)]
    likely = list("  \'\'\'stdlreÅé9.") * 12
    texts = ["".join(rng.choice(common + likely, 60)) for _ in range(400)] + ["I'LL say <|endoftext|> it's 10²", ""]
    want = [encoder.whole(text) for text in texts]
    monkeypatch.setattr(encoder, "whole", None)
    assert [encoder.encode(text) for text in texts] == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_common_texts_with_typographic_marks_are_split_into_words(monkeypatch, name):
    """Random text, made up for the test, with capitals, runs of white space, dashes and curly quotes."""
    rng = np.random.default_rng(6)
    encoder = PieceEncoder(_tokenizer(name))
    codes = (9, 10, 13, *range(32, 127), *range(161, 384), *range(0x2010, 0x2028), *range(0x2030, 0x205F), 0x20AC)
    common = [chr(c) for c in codes if c not in (0xAD, 0x130)]
    likely = list("      \n\n\t\r'''stdlreÅéTHE9.’") * 12
    texts = ["".join(rng.choice(common + likely, 60)) for _ in range(600)]
    texts += ["I'LL say <|endoftext|> it's 10²", "", " ", "end \n\n ", "\n\n\n  if x:\n\t\t return “x”…", "'s 's it's"]
    want = [encoder.whole(text) for text in texts]
    monkeypatch.setattr(encoder, "whole", None)
    assert [encoder.encode(text) for text in texts] == want


def test_pieces_behind_line_breaks():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = PieceEncoder(_tokenizer(name))
        for text in ("\nFirst line,\nÉlan!", "\t\tTabs \r\n\r\nparagraph.", "  two\n  three", "end\n", "\n.\n's it's\n"):
            assert encoder.encode(text) == encoder.whole(text)


def test_toxicity_and_grades_on_held_out_documents(spark):
    """Invented insults mark toxic texts, and capitals with many marks poor ones."""
    rnd = random.Random(9)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    rows = []
    for k in range(1600):
        text = [rnd.choice(words) for _ in range(40)]
        toxic, grade = int(k % 4 == 1), k % 3
        text[5:5 + 3 * toxic] = [f"zorgl{rnd.choice(words)[:2]}" for _ in range(3 * toxic)]
        text[20:20 + 8 * (2 - grade)] = [w.upper() + "!!" for w in text[20:20 + 8 * (2 - grade)]]
        rows.append((k, " ".join(text), toxic, grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, grade int").repartition(2)
    labels = docs.select("doc_id", "toxic", "grade")
    model = toxicity.train(docs, labels)
    scored = toxicity.toxicity_scores(docs, model).join(labels, "doc_id").where(is_held_out())
    assert scored.where("predicted = toxic").count() > 0.97 * scored.count()
    assert len(model.features) < 5000
    grades = grading.train(docs, labels, "grade")
    assert len(grades.thresholds) == 2 and grades.thresholds[0] < grades.thresholds[1]
    graded = grading.quality_grades(docs, grades).join(labels, "doc_id").where(is_held_out())
    assert graded.where("round(expected_grade) = grade").count() > 0.85 * graded.count()
    assert graded.where("keep = (grade > 0)").count() > 0.9 * graded.count()


def test_word_order_raises_pseudo_likelihood(spark):
    """In the invented language every word has one follower."""
    words = [f"{a}{b}" for a in "bcdfg" for b in "aeiou"]
    rnd = random.Random(2)
    texts = []
    for k in range(400):
        at = rnd.randrange(25)
        text = [words[(at + j) % 25] for j in range(60)]
        if k % 8 == 0:
            rnd.shuffle(text)
        texts.append((k, " ".join(text)))
    docs = spark.createDataFrame([*texts, (None, None), (500, "")], "doc_id long, text string")
    found = lmscore.pseudo_likelihood(docs, lmscore.train(docs)).toPandas()
    mixed = found["doc_id"] % 8 == 0
    assert found[~mixed]["log_score_per_word"].min() > found[mixed]["log_score_per_word"].max()
    assert len(found) == 402 and found["log_score_per_word"].isna().sum() == 2


def test_context_tells_words_of_a_large_vocabulary_apart(spark):
    """In the invented language each of 1,000 equally frequent words has one follower."""
    rnd = random.Random(5)
    texts = []
    for k in range(2000):
        at = rnd.randrange(1000)
        text = [f"w{(at + j) % 1000}" for j in range(60)]
        if k % 8 == 0:
            rnd.shuffle(text)
        texts.append((k, " ".join(text)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = lmscore.pseudo_likelihood(docs, lmscore.train(docs)).toPandas()
    mixed = found["doc_id"] % 8 == 0
    assert found[~mixed]["log_score_per_word"].mean() > found[mixed]["log_score_per_word"].mean() + 1


def test_rare_words_score_by_their_own_counts(spark):
    """Invented texts: 200,000 words that occur once, and one that occurs three times."""
    rows = [(k, " ".join(f"r{k}x{j}" for j in range(1000))) for k in range(200)]
    rows += [(1000, "seldom"), (1001, "seldom"), (1002, "seldom"), (1003, "once")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.log_score for r in lmscore.pseudo_likelihood(docs, lmscore.train(docs)).collect()}
    assert found[1000] == pytest.approx(np.log(3 / 200_004)) and found[1003] == pytest.approx(np.log(1 / 200_004))


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    ranks, file = _tokenizer("byte_bpe_50k.tiktoken"), _tokenizer("byte_bpe_50k.json")
    path = fresh_dir(spark, "test-ids")
    idstore.write_store(nothing, path, file, 2)
    for found in (
        repeats.without_repeats(nothing), repeats.trimmed(nothing), digests.edit_report(nothing), simhash.one_of_each(nothing),
        bytepair.decode_documents(bytepair.encode_documents(nothing, ranks), ranks), packing.packed_documents(nothing, file, 2),
        toxicity.toxicity_scores(nothing, toxicity.train(nothing, labels)), lmscore.pseudo_likelihood(nothing, lmscore.train(nothing)),
        grading.quality_grades(nothing, grading.train(nothing, labels, "quality")),
        idstore.read_ids(spark, path, idstore.document_keys(nothing)),
    ):
        assert found.count() == 0


def test_odd_rows_can_be_filtered_and_scored(docs, rows):
    labels = docs.selectExpr("doc_id", "cast(null as int) as toxic")
    model = toxicity.train(docs, labels)
    assert toxicity.toxicity_scores(docs, model).where("score = 0.5").count() == len(rows)
    assert toxicity.without_toxic(docs, model, threshold=0.6).exceptAll(docs).isEmpty()
    assert grading.well_written(docs, grading.train(docs, labels, "toxic")).columns == docs.columns
