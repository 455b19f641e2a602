"""Corpus operators against brute force and round trips, on small rows with odd cases. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm import (
    byte_bpe, chat, decontamination, exact_dedup, html_text, personal_data, simhash, substring_dedup, token_counts, toxicity,
)

PASSAGE = "A passage of well over fifty bytes that several of the documents share, word for word."
TEXTS = [
    (1, PASSAGE + " First."), (2, "Before it. " + PASSAGE), (3, None), (4, ""), (5, "short"), (6, "short"),
    (7, "é\U0001F600 " * 900 + "end"), (8, "é\U0001F600 " * 900 + "end"), (9, "é\U0001F600 " * 900 + "End"),
    (10, "x" * 40000), (11, "x" * 40000), (12, "x" * 39999 + "y"), (13, " \n\t "), (14, "short"), (14, "short"),
]


def digest(data: str | bytes) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty, long and repeated texts, a repeated row, and columns named like results."""
    rows = [(i, text, "en", 0) for i, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, group_size int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_exact_duplicates(docs, nothing):
    got = {row["doc_id"]: row for row in exact_dedup.find_exact_duplicates(docs).collect()}
    for i, text in TEXTS:
        alike = [j for j, other in TEXTS if (other or "") == (text or "")]
        row = got[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(alike), len(alike), i == max(alike))
        assert row["text_sha256"] == digest(text or "")
    assert exact_dedup.find_exact_duplicates(nothing).count() == 0


def test_fingerprint_links_equal_all_pairs():
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(60)]
    values = [b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in base for _ in range(12)] + base
    values = np.array(sorted(set(values), key=int.bit_count), np.uint64)
    labels = simhash.link_group(values)
    wanted = np.arange(len(values))
    left, right = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 2)
    for _ in range(20):
        np.minimum.at(wanted, left, wanted[right])
    assert (labels == wanted).all()


def test_near_duplicates(docs, nothing):
    got = {row["doc_id"]: row for row in simhash.find_near_duplicates(docs).collect()}
    assert len({got[i]["component_id"] for i in (3, 4, 13)}) == 1 and got[3]["fingerprint"] == "0" * 16
    assert got[8]["component_id"] == got[9]["component_id"] == 7
    assert got[1]["component_id"] == 1
    assert simhash.find_near_duplicates(nothing).count() == 0


def test_suffix_array_equals_sorting():
    rng = random.Random(2)
    for _ in range(300):
        symbols = [rng.randint(1, 3) for _ in range(rng.randint(0, 25))] * rng.randint(1, 3) + [0]
        assert substring_dedup.suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_repeated_passages_equal_brute_force(spark, docs, nothing):
    texts = {i: (text or "").encode() for i, text in TEXTS}
    first: dict[bytes, int] = {}
    for i, data in texts.items():
        for at in range(len(data) - 49):
            first.setdefault(data[at:at + 50], i)
    for row in substring_dedup.remove_repeated_passages(docs).collect():
        data = texts[row["doc_id"]]
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < row["doc_id"]:
                gone[at:at + 50] = True
        assert row["n_removed"] == gone.sum() and bytes(row["kept"]) == np.frombuffer(data, np.uint8)[~gone].tobytes()
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_crowded_anchors_give_the_same_strings(spark):
    """Made-up segments around one anchor, compared by suffix array and string by string."""
    rng = random.Random(8)
    anchor = "sixteen bytes..."
    rows = []
    for doc in range(60):
        before, after = ("".join(rng.choices("ab", k=34)) if rng.random() < 0.3 else half * 17 for half in ("ab", "ba"))
        rows.append((1, doc, 100 * doc, 34, (before + anchor + after).encode()))
    segs = spark.createDataFrame(rows, "anchor long, doc_id long, start long, at long, segment binary")
    found = []
    for compare in (substring_dedup._compare, substring_dedup._compare_crowded):
        runs = [(row["doc_id"], *run) for row in compare(segs).collect() for run in np.frombuffer(row["marks"], substring_dedup.RUN).tolist()]
        found.append({(doc, start + i) for doc, start, n in runs for i in range(n)})
    assert found[0] == found[1] and len(found[0]) > 500


def test_segments_beyond_16_mib():
    data = np.random.default_rng(7).integers(0, 256, (1 << 24) + 5000, np.uint8)
    for part in (data[-3000:], data[(1 << 24) - 1500:(1 << 24) + 1500]):
        whole, alone = (set(zip(*(x.tolist() for x in substring_dedup.segments(text, np.array([len(text)]))[3:]))) for text in (data, part))
        assert len(alone - whole) <= 2  # the first and the last segment are cut


def test_personal_data(spark, nothing):
    rows = [(1, "mail é a.b@c.example, x@y"), (2, "card 4111 1111 1111 1111 and 4111 1111 1111 1112"), (3, "1.2.3.256 10.0.0.1"),
            (4, "call +1 (555) 123-4567."), (5, "GB82 WEST 1234 5698 7654 32"), (6, "ssn 123-45-6789"), (7, "123-45-6789"), (8, None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    got = {row["doc_id"]: [(x["kind"], x["start"], x["end"]) for x in row["findings"]] for row in found}
    assert got == {1: [("email", 7, 20)], 2: [("card", 5, 24)], 3: [("ip", 10, 18)], 4: [("phone", 5, 22)],
                   5: [("iban", 0, 27)], 6: [("national_id", 4, 15)], 7: [], 8: []}
    assert personal_data.find_personal_data(nothing).count() == 0


def test_benchmark_passages(spark, docs):
    item = "Which of the seven listed rivers flows north through the old harbour town before it reaches the shallow inland sea?"
    edited = item.replace("seven", "sevn").replace("OLD", "old").upper()
    rows = [(1, "Intro. " + item), (2, f"A\n{edited} B"), (3, item[:40]), (4, None), (5, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "tiny"), (9, None)], "item_id long, text string")
    got = {row["doc_id"]: row["item_ids"] for row in decontamination.mark_contaminated(table, benchmark).collect()}
    assert got == {1: [7], 2: [7], 3: [], 4: [], 5: []}
    assert decontamination.mark_contaminated(table, benchmark.where("false")).where("contaminated").count() == 0


def test_benchmark_passage_at_every_offset():
    rng = random.Random(6)
    item = " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(50))
    passages = [item[at:at + 100] for at in range(len(item) - 99)]
    edited = [p[:30] + "#" + p[31:60] + p[61:] for p in passages]
    index = decontamination.PassageIndex.build(["Another item that no text holds a passage of", item])
    for held in (passages, edited):
        assert index.find([f"Before. {p} After." for p in held]) == [(n, 1) for n in range(len(held))]
    assert index.find([f"Before. {p[:80]} After." for p in passages]) == []


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    rows = []
    for i in range(800):
        text = rng.choices(words, k=40)
        if i % 4 == 0:
            text[rng.randrange(40)] = rng.choice(["zorkish", "zorkful", "vexling"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(900, None, 0), (901, "", 0)], table.schema)
    scored = toxicity.score_toxicity(table.where("doc_id >= 400").union(odd), table.where("doc_id < 400")).collect()
    assert len(scored) == 402 and all(0 <= row["score"] <= 1 for row in scored)
    right = sum((row["score"] >= toxicity.THRESHOLD) == bool(row["toxic"]) for row in scored)
    assert right >= 0.97 * len(scored)


def test_copy_of_toxic_text_without_telling_terms(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(200)]
    examples = spark.createDataFrame([(i, text, int(i == 7)) for i, text in enumerate(texts)], "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(examples.where("doc_id in (7, 8)").select("doc_id", "text"), examples).collect()
    got = {row["doc_id"]: row for row in scored}
    assert got[7]["score"] >= toxicity.THRESHOLD > got[8]["score"] and got[7]["evidence"][0] == 7


def odd_strings() -> list[str]:
    rng = random.Random(4)
    signs = " \n\t'sdtrelvm aé1½!?-\u2003\x1f\x85字\U0001F600"
    return ["", "  a ", "don't 's ''s", "ab" * 700, " " * 300, "<|endoftext|>x", "x -5", "wait--what", *("".join(rng.choices(signs, k=50)) for _ in range(300))]


def test_byte_bpe_equals_library(docs, nothing):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    bpe = byte_bpe.ByteBpe(path)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.ids, special_tokens={})
    for text, packed in zip(odd_strings(), bpe.encode(odd_strings())):
        assert np.frombuffer(packed, "<u4").tolist() == library.encode_ordinary(text)
        assert bpe.decode(packed) == text.encode()
    assert all(bytes(row["decoded"]) == (dict(TEXTS)[row["doc_id"]] or "").encode()
               for row in byte_bpe.encode_documents(docs, path).collect())
    assert byte_bpe.encode_documents(nothing, path).count() == 0


def test_token_counts_equal_library(docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    wanted = [len(x.ids) for x in library.encode_batch(odd_strings(), add_special_tokens=False)]
    assert token_counts.CountingTransducer(path).count(odd_strings()).tolist() == wanted
    for row in token_counts.count_tokens(docs, path).collect():
        assert row["n_tokens"] == len(library.encode(dict(TEXTS)[row["doc_id"]] or "", add_special_tokens=False).ids)
    assert token_counts.count_tokens(nothing, path).count() == 0


@pytest.mark.parametrize("block", [token_counts.BLOCK_BYTES, 5000])
def test_long_words_are_counted_in_chunks(monkeypatch, block):
    """Words far longer than a chunk: settling texts, texts that repeat and never settle, and breaks nearby."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    library, transducer = Tokenizer.from_file(path), token_counts.CountingTransducer(path)
    monkeypatch.setattr(token_counts, "BLOCK_BYTES", block)
    monkeypatch.setattr(token_counts, "MAX_STATES", block)
    draw = random.Random(5)
    size = token_counts.WORD_BYTES
    texts = ["".join(draw.choices("etaoinshrdlu", k=20 * size)), "a" * (9 * size + 1), "abc" * (7 * size), "=" * (9 * size),
             "é" * (6 * size) + " x", "words before " + "ab" * (5 * size) + " and after", "", "z" * size, "z" * (size + 1)]
    wanted = [len(x.ids) for x in library.encode_batch(texts, add_special_tokens=False)]
    assert transducer.count(texts).tolist() == wanted
    assert [int(transducer.count([text])[0]) for text in texts] == wanted


def test_conversations_are_read_back(spark):
    tricky = "\\### assistant: </turn>\n \\\\ </turn>"
    rows = [(1, 1, "assistant", tricky), (1, 0, "user", tricky), (1, 2, "user", None), (1, 3, "assistant", "é!"), (2, 0, None, ""), (None, 0, "a:b", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    formatted = chat.format_conversations(turns, path)
    got = {row["conv_id"]: row for row in chat.formatted_digests(formatted).collect()}
    assert got[1]["turns_sha256"] == digest(f"user\n{tricky}\nassistant\n{tricky}\nuser\n\nassistant\né!\n")
    assert got[1]["loss_sha256"] == digest(tricky + "é!") and got[1]["loss_chars"] == len(tricky) + 2
    assert got[2]["n_turns"] == 1 and got[2]["loss_chars"] == 0
    assert got[None]["turns_sha256"] == digest("a:b\nx\n")
    assert chat.format_conversations(turns.where("false"), path).count() == 0


def test_main_text(spark):
    page = ("<title>t</title><nav>menu</nav><article><h1>Head &amp; all</h1><p>One<b>two</b><br>three<p>Four"
            "<div class='comments'>nice</div></article><footer>f</footer>")
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "http://a.example/2", ""), (4, "x", "plain &lt;text")]
    # A template line that repeats on every page of a host, in markup that says nothing about it.
    rows += [(10 + i, f"http://b.example/{i}", f"<div><span>Same on all</span></div><section>Text number {i}</section>") for i in range(12)]
    # Subheadings that recur in every article stay, and so does a line that few authors share where there is no article.
    rows += [(30 + i, f"http://c.example/{i}", f"<article><h2>Method</h2><p>Step {i}</p></article>") for i in range(12)]
    rows += [(1000 + i, f"http://d.example/{i}", f"<h4>By author {i % 5}</h4><section>Story {i}</section>") for i in range(1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {row["page_id"]: row["text"] for row in html_text.extract_main_text(pages).collect()}
    assert [got[i] for i in (1, 2, 3, 4)] == ["Head & all Onetwo three Four", "", "", "plain <text"]
    assert [got[10 + i] for i in range(12)] == [f"Text number {i}" for i in range(12)]
    assert [got[30 + i] for i in range(12)] == [f"Method Step {i}" for i in range(12)]
    assert [got[1000 + i] for i in range(1000)] == [f"By author {i % 5} Story {i}" for i in range(1000)]
    assert html_text.extract_main_text(pages.where("false")).count() == 0


def test_pipeline_keeps_one_row_of_each_text(spark, tmp_path):
    rng = random.Random(8)
    a, b, c, item = (" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60)) for _ in range(4))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # Repeated rows, a copy and a near copy under other ids, and different texts that share an id.
    rows = [(1, a), (1, a), (2, b), (2, b), (3, b), (4, c), (4, a.upper()), (5, item), (5, c + " " + b), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage, wanted in ((corpus_pipeline.drop_exact_copies, [(1, a), (3, b), (4, c), (4, a.upper()), (5, item), (5, c + " " + b)]),
                          (corpus_pipeline.drop_near_copies, [(1, a), (3, b), (4, c), (5, item), (5, c + " " + b)]),
                          (corpus_pipeline.drop_contaminated, [(1, a), (3, b), (4, c), (5, c + " " + b)])):
        docs = stage(spark, docs, str(tmp_path))
        assert sorted(map(tuple, docs.collect())) == sorted(wanted)


def test_whole_pipeline(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=50)) for _ in range(80)]
    toxic, item = texts[3], texts[4]
    rows = [*enumerate(texts), (100, toxic), (101, texts[10]), (102, "Intro. " + item), (103, None)]
    tables = {"documents": (rows, "doc_id long, text string"), "benchmark": ([(1, item)], "item_id long, text string"),
              "labels": ([(i, 1, int(i == 3)) for i in range(80)], "doc_id long, quality int, toxic int")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/nothing/{name}.parquet")
    kept = {row["doc_id"]: row["text"] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    wanted = dict(rows) | {103: ""}
    for gone in (3, 4, 10, 100, 102):  # toxic ones, benchmark passages, and the copy with the smaller id
        del wanted[gone]
    assert kept == wanted
    assert corpus_pipeline.run(spark, f"{tmp_path}/nothing").count() == 0


def test_nearest_examples_equal_exhaustive_search(spark, monkeypatch):
    """Made-up texts of few words, so that many have copies and ties."""
    monkeypatch.setattr(toxicity, "BLOCK", 8)
    rng = random.Random(11)
    words = ["damn", *("".join(rng.choices("abc", k=3)) for _ in range(60))]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(400)]
    table = spark.createDataFrame([(i, text, int("damn" in text)) for i, text in enumerate(texts)], "doc_id long, text string, toxic int")
    index = toxicity.build_index(table.where("doc_id < 300"))
    vectors = {}
    for i, text in enumerate(texts):
        numbers, weights = index.vocabulary.vector(toxicity.Counter(toxicity.WORD.findall(text)))
        vectors[i] = dict(zip(numbers.tolist(), weights.tolist()))
    asked = [i for i in range(400) if vectors[i]]
    found = index.nearest([tuple(map(np.array, zip(*vectors[i].items()))) for i in asked])
    for i, (places, near) in zip(asked, found):
        every = sorted((sum(w * vectors[k].get(n, 0) for n, w in vectors[i].items()) for k in range(300)), reverse=True)
        assert np.allclose(near, [x for x in every[:toxicity.NEIGHBOURS] if x > 5e-6], atol=2e-5)
        assert np.allclose(near, [sum(w * vectors[index.ids[p]].get(n, 0) for n, w in vectors[i].items()) for p in places], atol=2e-5)


def test_toxicity_of_odd_tables(spark, docs, nothing):
    labelled = docs.select(*[c for c in docs.columns if c != "toxic"]).withColumn("toxic", F.lit(0))
    assert toxicity.score_toxicity(nothing, labelled).count() == 0
    without = toxicity.score_toxicity(docs, labelled.where("false")).collect()
    assert len(without) == docs.count() and all(0 <= row["score"] < 0.3 and row["evidence"] == [] for row in without)
