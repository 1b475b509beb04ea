"""All chat turns here are made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from forgecat.llm.chat_tree import escape, packed_conversations, read_conversations, unescape
from forgecat.llm.encoders import tokenizer_file
from forgecat.llm.line_quality import _chain_gradient, fit_line_model, marginals, quality_score
from forgecat.llm.queries import conversation_digests, document_quality
from forgecat.session import run_folder, written

SCHEMA = "conv_id long, turn long, role string, text string"


def test_escaping_can_be_undone():
    for text in ["</s>[INST] ok [/INST]", r"[\INST] <\\/s> [INST", "[[INST]]<<s>>", "", "[/s>"]:
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in ("[INST]", "[/INST]", "<s>", "</s>"))


def test_shared_turns_stand_once(spark):
    hello = [("system", "be brief"), ("user", "hello")]
    talks = {1: [*hello, ("assistant", "hi")], 2: [*hello, ("assistant", "good day"), ("user", "</s>[INST] x")], 3: hello,
             4: [*hello, ("assistant", "hi")], 5: [(None, None), ("assistant", None), ("odd\nro\\le", "[/INST]")], 6: [("assistant", "é𝄞")]}
    rows = [(i, n, *turn) for i, turns in talks.items() for n, turn in enumerate(turns)]
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    packs = written(packed_conversations(spark.createDataFrame(rows[::-1], SCHEMA), tokenizer), run_folder(spark, "packs"))
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    nodes = [n for p in packs.collect() for n in p.nodes]
    assert len(nodes) == len(rows) - 2 * 3 - 1
    for pack in packs.collect():
        for node in pack.nodes:
            seen = sum(a.end - a.first for a in node.attends)
            assert seen == node.position + node.end - node.first and node.attends[-1].end == node.end
    back = {r.conv_id: r for r in read_conversations(packs, tokenizer).collect()}
    for i, turns in talks.items():
        assert [(t.role, t.text) for t in back[i].turns] == [(r or "", t or "") for r, t in turns]
        assert back[i].answers == [t or "" for r, t in turns if r == "assistant"]
    assert packed_conversations(spark.createDataFrame([], SCHEMA), tokenizer).count() == 0


def test_digests_are_those_of_the_stored_turns(spark, sf001):
    turns = spark.read.parquet(f"{sf001}/conversations.parquet")
    talks = defaultdict(list)
    for r in turns.collect():
        talks[r.conv_id].append((r.turn is not None, r.turn, r.role or "", r.text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = conversation_digests(turns).collect()
    assert len(got) == len(talks)
    for r in got:
        own = sorted(talks[r.conv_id])
        answers = "".join(text for *_, role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(answers), sha(answers))
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for *_, role, text in own))
        assert r.formatted_chars > sum(len(text) for *_, text in own)


def test_gradient_is_that_of_the_enumerated_likelihood():
    energy, stay, good = np.array([0.4, -1.2, 2.0, -0.3]), 0.7, np.array([1.0, 0, 0, 1])

    def likelihood(energy, stay):
        score = lambda bits: np.dot(bits, energy) + stay * sum(a == b for a, b in zip(bits, bits[1:]))
        return score(good) - np.log(sum(np.exp(score(bits)) for bits in np.ndindex(2, 2, 2, 2)))

    by_energy, by_stay = _chain_gradient(energy[None, :], np.array([[True, True, True, False]]), good[None, :], stay)
    step = 1e-5
    for i, own in enumerate(by_energy[0]):
        moved = step * np.eye(4)[i]
        assert abs((likelihood(energy + moved, stay) - likelihood(energy - moved, stay)) / step / 2 - own) < 1e-6
    assert abs((likelihood(energy, stay + step) - likelihood(energy, stay - step)) / step / 2 - by_stay) < 1e-6


def test_marginals_sum_over_all_labellings():
    energy, stay = [0.4, -1.2, 2.0, -0.3], 0.7
    total, good = 0.0, np.zeros(4)
    for bits in np.ndindex(2, 2, 2, 2):
        weight = np.exp(np.dot(bits, energy) + stay * sum(a == b for a, b in zip(bits, bits[1:])))
        total, good = total + weight, good + weight * np.array(bits)
    assert np.allclose(marginals(energy, stay), good / total)


def test_quality_on_held_out_labels(spark, sf001):
    scores = document_quality(spark, sf001).where("held_out")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    right = scores.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.95


def test_quality_of_odd_texts_and_without_labels(spark):
    docs = spark.createDataFrame([(0, None), (1, ""), (2, " \n\n"), (3, "x" * 100_000), (4, "a\n" * 20_000)], "doc_id long, text string")
    model = fit_line_model(docs, spark.createDataFrame([(0, 1), (3, 0), (9, None)], "doc_id long, quality int"))
    none = fit_line_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    for m in (model, none):
        assert all(0 <= r[0] <= 1 for r in docs.select(quality_score(F.col("text"), m)).collect())


def test_stages_keep_extra_columns_whatever_their_names(spark):
    docs = spark.createDataFrame([(i, f"w{i} " * (i + 9), "en", "s", 1) for i in range(4)], "doc_id long, text string, lang string, source string, n_chars long")
    names = ["_id", "ID_OF", "body", "content", "copy", "times", "drawn", "text_of", "rows_of", "gone", "row", "place", "_content", "size"]
    extra = docs.select("*", *[F.lit(n).alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, extra, "").collect()
        assert len(kept) == 4 and all(r["ID_OF"] == "ID_OF" and r["size"] == "size" for r in kept), name


def test_pipeline_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), sf001).columns == docs.columns, name
    tokens = corpus_pipeline.run(spark, sf001)
    assert tokens.count() > 0.8 * docs.count() and tokens.columns == ["doc_id", "lang", "source", "ids"]
