"""The corpus operators on small made-up rows, against brute force, round trips and the tokenizers library."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from alphaframe.llm import ngram_join
from alphaframe.llm.benchmark_overlap import BenchmarkIndex, find_benchmark_items
from alphaframe.llm.byte_bpe import Vocabulary, vocabulary_file
from alphaframe.llm.components import connected_components
from alphaframe.llm.embedding_dups import embedding_links
from alphaframe.llm.encoding import Transducer, decode, encode, round_trip
from alphaframe.llm.language_crf import detect_language, fit_languages, forward_backward, marginals
from alphaframe.llm.license_scan import MIT_TEXT, find_licenses
from alphaframe.llm.line_dedup import drop_shared_lines
from alphaframe.llm.ngram_join import PrefixTree, ngram_components
from alphaframe.llm.token_counts import count_tokens, token_count, whole_tokens
from alphaframe.llm.toxicity import Lexicon, learn_lexicon, toxicity
from alphaframe.llm.training_order import permute, read_training_order, write_training_order
from alphaframe.session import scratch_path

DOCS = "doc_id long, text string, source string, n_lines string"  # n_lines clashes with a result column
ODD = [None, "", " ", "\n\n", "a  b\n c\t", "ñandú 日本語 \U0001f600", "<|endoftext|> x", "=" * 9000, "it's 12 o'clock !"]


@pytest.fixture(scope="module")
def library():
    tokenizers = pytest.importorskip("tokenizers")
    return tokenizers.Tokenizer.from_file(vocabulary_file())


@pytest.fixture(scope="module")
def vocabulary():
    with open(vocabulary_file(), encoding="utf-8") as file:
        return Vocabulary(file.read())


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "made up", "x") for i, text in enumerate(texts)], DOCS)


def test_encoding_equals_library_and_round_trips(spark, library):
    docs = documents(spark, ODD).withColumn("ids", encode(spark, F.col("text")))
    rows = docs.select("text", "ids", decode(spark, F.col("ids")).alias("back"), token_count(spark, F.col("text")).alias("n"),
                       round_trip(spark, F.col("text")).alias("both"))
    for row in rows.collect():
        expected = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["ids"], row["n"], row["back"]) == (expected, len(expected), row["text"] or "")
        assert tuple(row["both"]) == (row["ids"], row["back"])


def test_new_words_of_many_texts_are_merged_side_by_side(vocabulary, library):
    draw, coder = random.Random(4), Transducer(vocabulary)
    words = ["".join(draw.choices("theinrsé7'", k=draw.randint(1, 12))) for _ in range(3000)]  # made up for this test
    texts = [*(text or "" for text in ODD), *(" ".join(draw.choices(words, k=50)) for _ in range(200))]
    one_by_one, coder._encode_piece = [], lambda text, encode=coder._encode_piece: one_by_one.append(text) or encode(text)
    found = [np.frombuffer(ids, "i4").tolist() for ids in coder.encode_all(texts)]
    assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert len(one_by_one) <= len(texts)  # the first word of each


def test_long_runs_need_no_more_than_the_lookahead(vocabulary, library):
    transducer, draw, whole = Transducer(vocabulary), random.Random(1), whole_tokens(vocabulary)
    for letters in ("a", "theinr", "abcdefghijklmnopqrstuvwxyz", "=-_"):
        text = "".join(draw.choices(letters, k=12_000))
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(transducer.encode(text), "i4").tolist() == expected
        assert count_tokens(vocabulary, whole, text) == len(expected)


def test_lines_that_three_documents_share_stay_in_the_last(spark):
    line, other = "a line that everybody has", "a line that two of them have"
    docs = documents(spark, [f"{line}\nown\n{other}", f" {line.upper()}\n{line}", f"x\n{line}\t\n{other}", None, "", "short\nshort"])
    found = {row["doc_id"]: (row["text"], row["n_lines"], row["n_dropped"]) for row in drop_shared_lines(docs).collect()}
    assert found == {0: (f"own\n{other}", 3, 1), 1: ("", 2, 2), 2: (f"x\n{line}\t\n{other}", 3, 0), 3: (None, 1, 0),
                     4: ("", 1, 0), 5: ("short\nshort", 2, 0)}


def test_licence_notices(spark):
    docs = documents(spark, ["code\nReleased under the MIT license\nmore", "nothing here", None, "", "All rights reserved!"])
    assert {(r["doc_id"], r["line_no"], r["license"]) for r in find_licenses(docs).collect()} == {
        (0, 1, "MIT"), (4, 0, "all-rights-reserved")}


def test_licence_notices_beside_other_words_and_over_lines(spark):
    wrapped = "\n# ".join(["", "Permission is hereby granted, free of charge, to any person obtaining a copy", "of this software and "
                           "associated documentation files (the \"Software\"), to deal", "in the Software without restriction, including"])
    docs = documents(spark, ["Copyright (c) 2020 Jane Doe. All rights reserved.", "This is released under the MIT License, see LICENSE.",
                             wrapped, "a\n\n" + MIT_TEXT[200:], "Released under the MIT License. " * 2, "all mit rights license reserved"])
    assert sorted((r["doc_id"], r["line_no"], r["license"]) for r in find_licenses(docs).collect()) == [
        (0, 0, "all-rights-reserved"), (1, 0, "MIT"), (2, 1, "MIT"), (3, 2, "MIT"), (4, 0, "MIT"), (4, 0, "MIT")]


def test_lexicon_folds_normalises_and_spares(spark):
    lexicon = Lexicon(((" idiot", 3.0),), (" idiot savant ",), slope=3.0, offset=-2.0)
    texts = ["you Id1ot", "you іdiots", "an idiot savant plays", "kind words", "", None]
    scores = [row[0] for row in documents(spark, texts).orderBy("doc_id").select(toxicity(F.col("text"), lexicon)).collect()]
    assert min(scores[:2]) > 0.7 > 0.2 > max(scores[2:])
    assert lexicon.score("idiot " + "word " * 500) < scores[0]


def test_lexicon_is_learned(spark):
    words = ["tree", "river", "stone", "cloud", "bread"]  # made-up training texts; "grumf" marks the bad ones
    rows = [(" ".join(words[(i + j) % 5] + str(i) for j in range(6))
             + (f" grumf{'aeio'[i // 2 % 4]}" if i % 2 else ""), i % 2) for i in range(80)]
    lexicon = learn_lexicon(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    assert lexicon.score("some grumfung now") > 0.7 > lexicon.score("some river now")
    assert learn_lexicon(spark.createDataFrame([], "text string, toxic int")).entries == ()


def test_copies_do_not_crowd_out_other_texts(spark):
    # Made-up training texts: one is repeated so often that few others would be picked by its share of rows.
    texts = [f"tree{i} river stone" + (f" grumf{i % 5}" if i % 2 else "") for i in range(80)]
    rows = [(text, i % 2) for i, text in enumerate(texts)] + [("grumf again", 1), ("river again", 0)] * 3_000
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    assert learn_lexicon(labelled, max_per_class=100).score("some grumfung now") > 0.7
    words = [("the house and the garden", "en"), ("la casa y el jardin", "es")]
    rows = [(f"{text} {i}", lang) for text, lang in words for i in range(20)] + [("zzz", "en"), ("qqq", "es")] * 3_000
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), max_per_language=30)
    found = documents(spark, [text for text, _ in words]).orderBy("doc_id").select(detect_language(F.col("text"), model).alias("x"))
    assert [(row["x"]["lang"], row["x"]["score"] > 0.9) for row in found.collect()] == [("en", True), ("es", True)]


def test_forward_backward_equals_enumeration():
    random_ = np.random.default_rng(3)
    scores, step = random_.random((6, 3)) + 0.1, random_.random((3, 3)) + 0.1
    got = marginals(*forward_backward(scores, step, np.array([4, 2])))
    for first, size in ((0, 4), (4, 2)):
        total = np.zeros((size, 3))
        for path in itertools.product(range(3), repeat=size):
            weight = np.prod([scores[first + t, x] for t, x in enumerate(path)]) * np.prod([step[a, b] for a, b in zip(path, path[1:])])
            total[np.arange(size), path] += weight
        assert np.allclose(got[first:first + size], total / total.sum(1, keepdims=True))


def test_language_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_languages(docs.where("doc_id % 3 != 1").select("text", "lang"), max_per_language=60)
    held = docs.where("doc_id % 3 = 1").select("lang", detect_language(F.col("text"), model).alias("found"))
    right, n = held.agg(F.sum((F.col("lang") == F.col("found.lang")).cast("int")), F.count("*")).first()
    assert right / n > 0.95
    empty = documents(spark, [None, "", "12 !"]).select(detect_language(F.col("text"), model).alias("found")).collect()
    assert [tuple(row["found"]) for row in empty] == [("und", 0.0)] * 3


def test_language_counts_every_word_of_a_piece(spark):
    rows = [("the house and the garden of the king", "en"), ("la casa y el jardinero del rey", "es")] * 2
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    docs = documents(spark, ["the,house,and,the,garden,of,jardinero", "the/house/and/the/garden (of/jardinero)"])
    assert [row[0] for row in docs.select(detect_language(F.col("text"), model)["lang"]).collect()] == ["en", "en"]


def near_texts():
    draw = random.Random(5)
    texts = [None, "", " \t ", "two words", "Two  words", "one"]
    for _ in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(20, 150))]
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("block", [256, 3])
def test_ngram_components_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)  # with small blocks, a group's sets meet in several of them
    monkeypatch.setattr(ngram_join, "SHORT_LIST", 0 if block == 3 else 200_000)  # one case for each way to join
    texts, n, percent = near_texts(), 4, 85
    sets = []
    for text in texts:
        words = (text or "").split()
        words = [w.lower() for w in words]
        size = min(n, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
    root = [*range(len(texts))]
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[i] = root[j] = min(root[i], root[j])
    rows = ngram_components(documents(spark, texts), n, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_long_sets_meet_copies_but_not_every_chance_partner(spark):
    draw, percent, sets = np.random.default_rng(3), 85, []
    for i in range(12):
        base = draw.integers(1000, 1 << 50, 300)
        base[:10] = range(10) if i == 0 else draw.integers(0, 10, 1)  # all sets share a number with the first two
        sets += [np.unique(np.where(draw.random(300) < change, draw.integers(1000, 1 << 50, 300), base)) for change in (0, 0.05)]
    rows = [(i, len(x), x[:len(x) - -(-percent * len(x) // 100) + len(x) * ngram_join.EXTRA // 100].tolist()) for i, x in enumerate(sets)]
    classes = spark.createDataFrame(rows, "node long, size long, first array<long>")
    centres = {i: set() for i in range(len(sets))}
    for row in ngram_join._groups(ngram_join._sharing(classes, percent), percent).collect():
        centres[row["node"]].add(row["centre"])
    pairs = [(i, j) for i, j in itertools.combinations(centres, 2) if similar(sets[i], sets[j], percent)]
    assert len(pairs) > 6 and all(centres[i] & centres[j] for i, j in pairs)
    assert {i for i in centres if 0 in centres[i]} == {0, 1}


def similar(a, b, percent):
    return 100 * len({*a} & {*b}) >= percent * len({*a} | {*b})


def test_prefix_tree_finds_all_similar_sets():
    draw = np.random.default_rng(2)
    sets = [np.unique(draw.integers(0, 40, draw.integers(1, 40))) for _ in range(60)] * 2
    tree = PrefixTree([*enumerate(sets)])
    for probe in sets[:60]:
        for percent in (50, 80, 100):
            assert sorted(tree.linked(probe, percent)) == [i for i, x in enumerate(sets) if similar(probe, x, percent)]


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 40), (40, 50), (7, 7), (None, 3)]
    got = {tuple(row) for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(31)} | {(40, 40), (50, 40)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_embedding_links_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(20, 24))
    vectors = [(base[i % 20] + draw.normal(size=24) * 0.2 * (i % 3)).astype("f4").tolist() for i in range(120)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [], [1e30] * 24, [1.0] * 24]
    rows = [(i, x, i % 2) for i, x in enumerate(vectors + odd)] + [(500, vectors[0], None)]
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    link = (x @ x.T >= 0.93) & (np.arange(120)[:, None] % 2 == np.arange(120) % 2) & ~np.eye(120, dtype=bool)
    got = {r["vec_id"]: r for r in embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert link.any() and [got[i]["n_links"] for i in range(120)] == link.sum(1).tolist()
    assert all(got[i]["component_id"] == got[j]["component_id"] for i, j in zip(*np.nonzero(link)))
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (120, 121, 122, 123, 124, 500))


def test_benchmark_items_in_documents(spark):
    draw = random.Random(6)
    words = [f"word{i}" for i in range(300)] + ["the", "of"] * 40
    items = [(i, " ".join(draw.choices(words, k=20)) + ". " + " ".join(draw.choices(words, k=8)) + ".") for i in range(40)]
    texts = [" ".join(draw.choices(words, k=200)) for _ in range(20)] + [None, ""]
    texts[3] = texts[3] + " " + items[7][1] + " " + texts[4]
    texts[5] = items[9][1].upper()
    benchmark = spark.createDataFrame([*items, (90, None), (91, " ")], "item_id long, text string")
    found = find_benchmark_items(documents(spark, texts), benchmark, items_at_once=25).collect()
    assert {(row["doc_id"], row["item_id"]) for row in found} == {(3, 7), (5, 9)}


def test_benchmark_items_with_a_changed_word_or_without_the_answer(spark):
    draw = random.Random(8)
    words = [f"word{i}" for i in range(300)]
    items = [(i, " ".join(draw.choices(words, k=12 + i)) + ". " + " ".join(draw.choices(words, k=9 + i)) + ".") for i in range(20)]
    changed = items[3][1].split()
    changed[-5] = "another"
    texts = [" ".join(changed), items[6][1].split(". ")[0], items[7][1].split(". ")[1], " ".join(draw.choices(words, k=200))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in find_benchmark_items(documents(spark, texts), benchmark).collect()}
    assert found.keys() == {(0, 3), (1, 6)}
    assert found[0, 3]["question"] == found[1, 6]["question"] == 1.0 and found[1, 6]["answer"] == 0.0


def test_benchmark_items_with_standing_marks(spark):
    items = [(1, "What is 3 + 4 - 2 = ? The sum , less two , is 5 ."), (2, "Quelle est la capitale du pays ? La ville : Lyon !")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, [f"before it {text} after it" for _, text in items])
    assert {(r["doc_id"], r["item_id"]) for r in find_benchmark_items(docs, benchmark).collect()} == {(0, 1), (1, 2)}


def test_benchmark_scores_do_not_depend_on_slices(spark):
    draw = random.Random(9)
    words = [f"word{i}" for i in range(60)]
    items = [(i, " ".join(draw.choices(words, k=10 + i)) + ".") for i in range(12)]
    docs = documents(spark, [" ".join(text.split()[2:]) for _, text in items])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole, sliced = ({(r["doc_id"], r["item_id"]): r["score"] for r in find_benchmark_items(docs, benchmark, n).collect()} for n in (100, 5))
    assert len(whole) == 12 and whole == pytest.approx(sliced)


def test_wand_finds_what_scoring_everything_finds():
    draw = random.Random(7)
    index = BenchmarkIndex([(i, " ".join(draw.choices("abcdefghijklmnopqrst", k=9))) for i in range(60)], threshold=0.5)
    for _ in range(50):
        terms = set(draw.sample(range(1, len(index.numbers) + 1), 8))
        score = [sum(v for t in terms for item, v in index.lists[t] if item == i) for i in range(60)]
        assert {i for i, _ in index.search(terms)} == {i for i, x in enumerate(score) if x >= 0.5 - 1e-9}


def test_permutation_and_resumed_reading(spark):
    for total in (1, 2, 5, 64, 1000):
        assert sorted(permute(np.arange(total), total, 9)) == [*range(total)]
    assert permute(np.arange(1000), 1000, 1).tolist() != permute(np.arange(1000), 1000, 2).tolist()
    docs = documents(spark, [*ODD, "some more words " * 50])
    folder = scratch_path(spark, "order-test")
    layout = write_training_order(docs, folder, length=16, per_shard=10)
    rows = read_training_order(spark, folder, layout).orderBy("slot").collect()
    assert [row["slot"] for row in rows] == [*range(layout.total)] and all(len(row["tokens"]) == 16 for row in rows)
    rest = read_training_order(spark, folder, layout, from_slot=25).orderBy("slot").collect()
    assert rest == rows[25:]
    ids = docs.select(F.explode(encode(spark, F.col("text"))).alias("id")).where("id != 50256").count()
    assert ids == sum(token != 50256 for row in rows for token in row["tokens"])
