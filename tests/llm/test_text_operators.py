"""Text operators against brute-force versions and exact round trips, on small rows made up for the tests."""

import re
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feira.llm import markov_language_model as markov
from feira.llm import byte_pairs
from feira.llm.byte_pairs import decode_ids, encode_and_decode, encode_texts, vocabulary_path
from feira.llm.language_id import page_languages
from feira.llm import near_duplicates as near_duplicates_module
from feira.llm.near_duplicates import near_duplicates
from feira.llm.repeated_passages import remove_repeated_passages
from feira.llm.source_mix import mix_sources
from feira.llm.token_files import WordTokenizer, read_token_files, with_checksums, write_token_files
from feira.llm.toxicity import score_toxicity, toxicity_model

SCHEMA = "doc_id long, text string, source string, key long, score double, n_words string"
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus():
    """Nulls, empty, short, long, repeated and nearly repeated texts, and columns with clashing names."""
    random = np.random.default_rng(4)
    some = [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(random.choice(some, n))
    base, passage = text(120).split(), text(40)
    texts = [None, "", " \n ", "Hello", "hello", "a a a a a a", "Ünï cödé 日本 <|endoftext|> x", text(5000)]
    texts += [" ".join(base), " ".join(base), " ".join(base[:60] + ["NEW"] + base[61:]), text(50) + "\n" + passage + "\t" + text(9), passage, "x " * 80]
    return [(i, t, [None, "b", "a", "é"][i % 4], 7, 0.5, "n") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, nothing):
    rows = [(d, words(t)) for d, t, *_ in corpus()]
    windows = [tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34)]
    for row, (_, all_words) in zip(remove_repeated_passages(docs).orderBy("doc_id").collect(), rows, strict=True):
        stay = [True] * len(all_words)
        for i in range(len(all_words) - 34):
            if windows.count(tuple(all_words[i : i + 35])) > 1:
                stay[i : i + 35] = [False] * 35
        assert row.text == " ".join(w for w, s in zip(all_words, stay, strict=True) if s)
        assert (row.n_words, row.n_removed, row.key) == (len(all_words), stay.count(False), 7)
    assert remove_repeated_passages(nothing).count() == 0


def test_near_duplicates(docs, nothing):
    sets = {}
    for d, t, *_ in corpus():
        w = words((t or "").translate(LOWER))
        sets[d] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    smallest = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((smallest[a], smallest[b]))
                smallest = {d: low if c == high else c for d, c in smallest.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 4, 80).collect()}
    assert found == {d: (len(s), smallest[d], d == smallest[d]) for d, s in sets.items()}
    assert near_duplicates(nothing).count() == 0


def test_near_copies_in_several_blocks(spark):
    """A group larger than a block: links between its members are found wherever they are."""
    random = np.random.default_rng(9)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for d in range(700):
        text = list(base)
        for at in random.integers(0, 200, random.integers(0, 6)):
            text[at] = f"own{d}"
        rows.append((d, " ".join(text)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 80)
    sets = [{tuple(t.split()[i : i + 4]) for i in range(197)} for _, t in rows]
    linked = [any(len(a & b) * 5 >= 4 * len(a | b) for b in sets if b is not a) for a in sets]
    components = dict(found.select("doc_id", "component_id").collect())
    assert sum(c != 0 for c in components.values()) == linked.count(False)


def test_source_mix(docs, nothing):
    found = mix_sources(docs).collect()
    assert {r.doc_id: r["size"] for r in found} == {d: len(words(t)) for d, t, *_ in corpus()}
    total = sum(r["size"] for r in found)
    sources = {r.source: (r.source_size, r.target) for r in found}
    assert sum(t for _, t in sources.values()) == pytest.approx(total)
    order = [*sorted(s for s in sources if s is not None), None]
    shares = {s: sources[s][1] / (i % 3 + 1) for i, s in enumerate(order) if sources[s][1] < 3 * sources[s][0] - 1e-6}
    assert max(shares.values()) == pytest.approx(min(shares.values()))
    assert all(0 <= r.taken <= 3 * r["size"] and r.taken == r.copies * r["size"] for r in found)
    assert {tuple(r) for r in found} == {tuple(r) for r in mix_sources(docs.repartition(5)).collect()}
    assert mix_sources(nothing).count() == 0


def test_source_mix_meets_its_targets(spark):
    rows = spark.range(3000).selectExpr("id doc_id", "repeat('w ', 1 + id % 50) text", "if(id % 3 = 0, 'hot', concat('s', id % 7)) source")
    taken = mix_sources(rows).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 50 for r in taken)


def test_equal_rows_are_mixed_one_by_one(spark):
    """Rows without doc_id, and one row many times over, each in a source whose target is two thirds of its size."""
    base = spark.range(600).selectExpr("cast(null as long) doc_id", "repeat('w ', 10) text", "'a' source")
    repeated = spark.range(500).selectExpr("7L doc_id", "repeat('w ', 12) text", "'a' source")
    for rows, size in ((base, 10), (repeated, 12)):
        docs = rows.union(spark.range(300).selectExpr("id + 100 doc_id", "repeat('w ', 10) text", "'b' source")).repartition(3)
        totals = lambda found: {tuple(r) for r in found.groupBy("source", "target").agg(F.sum("taken")).collect()}
        mixed = totals(mix_sources(docs))
        assert all(abs(taken - target) <= size for _, target, taken in mixed)
        assert mixed == totals(mix_sources(docs.repartition(5)))


def test_byte_pairs_match_the_library(docs, nothing):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary_path())
    found = {r.doc_id: r for r in decode_ids(encode_texts(docs)).collect()}
    for d, t, *_ in corpus():
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert np.frombuffer(found[d].token_ids, "<u4").tolist() == ids
        assert found[d].decoded == (t or "")
    assert decode_ids(encode_texts(nothing)).count() == 0


def test_encoding_and_decoding_share_a_python_process(docs):
    both = encode_and_decode(docs)
    assert both._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    apart = decode_ids(encode_texts(docs))
    assert both.columns == apart.columns and sorted(both.collect(), key=lambda r: r.doc_id) == sorted(apart.collect(), key=lambda r: r.doc_id)


def test_token_files(spark, docs, nothing, tmp_path):
    from tokenizers import Tokenizer

    path = vocabulary_path(name="word_bpe_49k.json")
    library, start = Tokenizer.from_file(path), 0
    write_token_files(docs, str(tmp_path / "files"), path)
    for row, (d, t, *_) in zip(with_checksums(read_token_files(spark, str(tmp_path / "files"))).orderBy("doc_id").collect(), corpus(), strict=True):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 1]
        assert tuple(row) == (d, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    write_token_files(nothing, str(tmp_path / "none"), path)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_remembered_words_are_bounded_by_their_memory(monkeypatch):
    """Texts made up for the test: every word is new and long, so that few words take much memory."""
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 100_000)
    pairs = byte_pairs.BytePairs(vocabulary_path())
    encoder = byte_pairs.Encoder(pairs)
    for first in range(0, 2000, 100):
        text = " ".join(f"{n}abcdefghij" * 20 for n in range(first, first + 100))
        (ids,) = encoder.encode([text])
        assert pairs.decode(ids).decode() == text
        assert sum(len(word[0] if isinstance(word, tuple) else word) for word in encoder.numbers) < 150_000


def test_words_encoded_together_have_the_ids_of_the_library():
    """Among them letters that fall apart when normalized, so that a word ends more than once."""
    from tokenizers import Tokenizer

    path = vocabulary_path(name="word_bpe_49k.json")
    lines = ["שׁלום, יִשׁ אב.", "ÉCOLE?? ﬁne! İstanbul ΟΔΟΣ.", "don't it's's a<|endoftext|>, 12a.", "\t a\x0bb  c\n", "", "ß ẞ!%% 日本語、"]
    ids, counts = WordTokenizer(path).encode(lines)
    library = Tokenizer.from_file(path)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode(x, add_special_tokens=False).ids for x in lines]


def test_toxicity_finds_unseen_spellings(spark, nothing):
    """Made-up insults in made-up prose; the scored spellings do not occur in the learning texts."""
    random = np.random.default_rng(2)
    prose = lambda: " ".join("".join(random.choice(list("aeiourstn"), random.integers(2, 8))) for _ in range(60))
    rows = [(i, prose() + (" you zblorgon fool " if i % 3 == 0 else " ") + prose()) for i in range(300)]
    learning = spark.createDataFrame(rows, "doc_id long, text string")
    labels = learning.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity_model(learning, labels)
    texts = [(0, prose() + " Zblorgons! " + prose()), (1, prose()), (2, None), (3, "")]
    scores = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert scores[0] > 0.5 > max(scores[1], scores[2], scores[3])
    assert score_toxicity(nothing, toxicity_model(nothing, labels)).count() == 0


def test_language_model(docs, nothing, monkeypatch):
    monkeypatch.setattr(markov, "AT_HAND", 100)  # so that most words take the join
    found = {r.doc_id: r for r in markov.language_model_scores(docs, F.col("doc_id") % 5 != 1).collect()}
    tokens = {d: [*words((t or "").translate(LOWER)), None] for d, t, *_ in corpus()}
    seen = [w for d, t in tokens.items() if d % 5 != 1 for w in t]
    count = {w: seen.count(w) for w in set(seen)}
    for d, text in tokens.items():
        base = sum(np.log10((count.get(w, 0) + 0.5) / (len(seen) + 0.5 * (len(count) + 1))) for w in text)
        assert (found[d].n_tokens, found[d].n_known, found[d].train_tokens) == (len(text), sum(w in count for w in text), len(seen))
        assert found[d].base_score == pytest.approx(base)
        assert found[d].score < 0
    assert markov.language_model_scores(nothing, F.lit(True)).count() == 0


def test_forward_recursion_is_a_distribution():
    """Over all sequences of two classes and an end, up to a length, probabilities add up to what the states leave."""
    random = np.random.default_rng(0)
    emits = np.zeros((markov.CLASSES, 2))
    emits[[0, 1, markov.END]] = random.dirichlet((1, 1, 1), 2).T
    model = markov.Markov(np.array([0.3, 0.7]), np.array([0.5, 0.5]), random.dirichlet((1, 1), 2), emits)
    sequences = [np.array([*map(int, f"{i:0{n}b}"[:n] if n else ""), markov.END]) for n in range(11) for i in range(2**n)]
    total = (10 ** markov.log_probabilities(model, sequences)).sum()
    state, left = model.start, 1.0
    for _ in range(11):
        left -= state @ emits[markov.END]
        state = (state * (1 - emits[markov.END])) @ model.moves
    assert total == pytest.approx(1 - left)


def test_page_languages(spark, nothing):
    """Made-up pages of two made-up languages; one without text follows its host, one with a wrong declaration its text."""
    texts = [(i, ("kra brok trak " if i % 2 else "lumi sela oni ") * 20, "kr" if i % 2 else "lu") for i in range(20)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    page = lambda i, host, lang, text: (i, f"http://{host}/x", f"<html lang='{lang}'><p>{text}</p></html>")
    pages = [page(i, "a.kr", "kr", "trak kra brok kra") for i in range(30)] + [page(i, "b.lu", "lu", "oni sela lumi") for i in range(30, 60)]
    pages += [(60, "http://a.kr/y", None), page(61, "b.lu", "kr", "sela oni lumi sela oni lumi " * 9), (62, None, "")]
    found = {r.page_id: r.language for r in page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), documents).collect()}
    assert len(found) == 63 and (found[0], found[30], found[60], found[61]) == ("kr", "lu", "kr", "lu")
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert page_languages(empty, documents).count() == 0


def test_common_passages_do_not_multiply_what_is_compared(spark, monkeypatch):
    """Texts that share only their last lines are chained by buckets, but not compared in full with each other."""
    # Made up for the test: each text has words of its own before the same footer; every hundredth has a near copy.
    footer = " ".join(f"footer{k}" for k in range(60))
    own = [" ".join(f"w{n}x{k}" for k in range(60)) for n in range(600)]
    rows = [(n, f"{words} {footer}") for n, words in enumerate(own)] + [(1000 + n, f"{own[n]} {footer} end") for n in range(0, 600, 100)]
    compared, compare = [], near_duplicates_module._compare

    def counted(found, percent):
        compared.append(found.count())
        return compare(found, percent)

    monkeypatch.setattr(near_duplicates_module, "BLOCK", 16)
    monkeypatch.setattr(near_duplicates_module, "_compare", counted)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == {n: n % 1000 for n, _ in rows}
    assert sum(compared) <= 4 * len(rows)


def test_word_tokenizer_takes_columns():
    """A slice of an Arrow column, nulls included, has the same ids as its texts in a list."""
    some = ["left out", None, "", " \n ", "The end, THE END\nof  the day.", "the day's end"]
    tokenizer = WordTokenizer(vocabulary_path(name="word_bpe_49k.json"))
    ids, counts = tokenizer.encode(pa.array(some).slice(1))
    expected, lengths = tokenizer.encode([text or "" for text in some[1:]])
    assert ids.tolist() == expected.tolist() and counts.tolist() == lengths.tolist()
    assert counts.tolist()[:3] == [0, 0, 0] and counts[3] > 0


def test_sketches_are_compared_once_for_each_pair():
    cells = np.random.default_rng(2).integers(0, 2, (150, near_duplicates_module.REGISTERS)).astype(np.int16)
    left = np.arange(150) % 2 == 0
    agreeing = (cells[:, None] == cells[None]).sum(axis=2)
    expected = {(a, b) for a in range(150) for b in range(150) if agreeing[a, b] >= 57 and left[a] and (b > a or not left[b])}
    found = [(int(a), int(b)) for a, others in near_duplicates_module._partners(cells, left, 57) for b in others]
    assert len(found) == len(expected) and set(found) == expected


def test_toxicity_scores_long_batches_in_small_pieces(spark, monkeypatch):
    class Sizes:
        """Stands in for a model: the log odds of a text are the megabytes of text scored together with it."""

        def odds(self, words):
            return np.full(len(words.bounds) - 1, len(words.data) / 1e6)

    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: SimpleNamespace(value=value))
    docs = spark.range(400, numPartitions=1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    scores = np.array([r.score for r in score_toxicity(docs, Sizes()).select("score").collect()])
    assert len(scores) == 400 and np.log(scores / (1 - scores)).max() < 0.6


def test_toxicity_keeps_the_type_of_numbers_as_text(spark):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, 12), (2, None)], "doc_id long, text int")
    scored = score_toxicity(docs, toxicity_model(docs, labels))
    assert scored.schema["text"] == docs.schema["text"] and [(r.doc_id, r.text) for r in scored.orderBy("doc_id").collect()] == [(1, 12), (2, None)]
