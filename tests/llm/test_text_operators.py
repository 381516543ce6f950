"""Text operators on small made-up rows, against brute force, round trips and held-out rows."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from roomrank.llm import chat, decontaminate, language, line_dedup, nearest, page_text, piece_tokens, repeated_passages, toxicity

DOCS = "doc_id long, text string, lang string, id long"
ODD = [(900, None, None, 1), (901, "", None, 1), (902, " \n\t ", None, 1), (903, "one two", None, 1), (904, "One  TWO", None, 1), (None, "no id", None, 1)]


def prose(seed, size, vocabulary=3000):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(size))


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_ids_equal_the_library_and_decode_back(spark, model_path):
    draw, library = random.Random(3), sentencepiece.SentencePieceProcessor(model_file=model_path)
    letters = "  ab eéthing\n\t▁.,<>s/[]INST日本語한😀Ａ\x00=-_0123ﬁ²"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(400)] + ["", None, " ", "a" * 5000, prose(1, 3000)]
    rows = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], DOCS)
    found = {r["doc_id"]: r for r in piece_tokens.encode_texts(rows, model_path, decoded_col="back").collect()}
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[k]["ids"], "<u4").tolist() == ids
        assert found[k]["back"] == library.decode(ids)
    assert piece_tokens.encode_texts(rows.limit(0), model_path).count() == 0


def test_leaks_equal_brute_force(spark):
    items = [(k, prose(k, 12 + 9 * k), 1) for k in range(8)] + [(50, None, 1), (51, "", 1), (52, "one two", 1)]
    rows = list(ODD)
    for k in range(8):
        words = items[k][1].split()
        rows.append((k, prose(100 + k, 4000) + " " + " ".join(words[: len(words) - k]) + " " + prose(200 + k, 50), "x", 1))
    docs, tests = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string, doc_id long")
    found = {(r["doc_id"], r["item_id"], r["n_shared"]) for r in decontaminate.find_leaks(docs, tests).collect()}
    want = {(d, i, len(shingles(t) & shingles(x))) for d, x, _, _ in rows for i, t, _ in items if shingles(t) and len(shingles(t) & shingles(x)) >= 0.75 * len(shingles(t))}
    assert found == want and len(want) >= 6
    assert decontaminate.find_leaks(docs, tests.limit(0)).count() == decontaminate.find_leaks(docs.limit(0), tests).count() == 0


def test_later_documents_lose_repeated_lines(spark):
    a, b, c, own = (prose(k, 12) for k in range(4))
    rows = [*ODD, (1, f"{a}\n{b}\nshort\n{c}", "x", 1), (2, f"{own}\n{a}\n{b}\nshort\nend", "x", 1), (3, f"{a}\n{b}\nshort\n{c}", "x", 1), (4, "short\nother", "x", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r["doc_id"]: (r["text"], r["n_cut_lines"]) for r in line_dedup.delete_repeated_lines(docs).collect()}
    assert found[1] == (rows[-4][1], 0) and found[2] == (f"{own}\nend", 3) and found[3] == ("", 4) and found[4] == ("short\nother", 0)
    assert all(found[i] == (t, 0) for i, t, _, _ in ODD)
    assert line_dedup.delete_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_go_only_beside_long_ones_and_recurring_lines_align(spark):
    a, b, own = (prose(30 + k, 12) for k in range(3))
    rows = [(1, f"title\n{a}\nend", "x", 1), (2, f"title\n{own}\n{a}\nlast", "x", 1), (3, f"{b}\nx\n{b}", "x", 1), (4, f"first\n{b}\nx\n{b}\nlast", "x", 1)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.delete_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: rows[0][1], 2: f"title\n{own}\nlast", 3: rows[2][1], 4: "first\nlast"}


def test_short_lines_go_in_runs_or_when_many_documents_have_them(spark):
    menu = "Home\nAbout our rooms\nPrices\nContact and map"
    rows = [(k, f"{prose(40 + k, 12)}\nAll rights reserved.\n{prose(60 + k, 12)}", "x", 1) for k in range(8)]
    rows += [(10, f"{menu}\nfirst", "x", 1), (11, f"second\n{menu}", "x", 1), (12, "Prices\nHome", "x", 1)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.delete_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {k: t if k in (0, 10, 12) else "second" if k == 11 else t.replace("All rights reserved.\n", "") for k, t, _, _ in rows}


def test_closing_lines_of_different_snippets_stay(spark):
    """Snippets made up for the test: only a chance line in common, however many there are."""
    rows = [(k, f"def f{k}(x):\n{prose(500 + k, 8)}\nreturn x\n}}", "x", 1) for k in range(90)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.delete_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {k: t for k, t, _, _ in rows}


def test_cut_lines_equal_a_brute_force_alignment(spark):
    """Documents of shared and own lines, some in another order; every pair is aligned by trying all series."""
    draw, shared, texts = random.Random(8), [prose(700 + k, 6) for k in range(9)], []
    for k in range(40):
        lines = [prose(1000 + 20 * k + j, 6) for j in range(3)] + draw.sample(shared, 4)
        draw.shuffle(lines)
        texts.append(lines)
    rows = [(k, "\n".join(lines), "x", 1) for k, lines in enumerate(texts)]
    found = line_dedup.delete_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    for row in found:
        lines = texts[row["doc_id"]]
        home = {x: min(k for k, other in enumerate(texts) if x in other) for x in lines}
        least = most = 0
        for earlier in set(home.values()) - {row["doc_id"]}:
            theirs = [texts[earlier].index(x) for x in lines if home[x] == earlier]
            series = max(n for n in range(1, len(theirs) + 1) for c in itertools.combinations(theirs, n) if list(c) == sorted(c))
            least, most = least + series, most + len(theirs)
        gone = [x for x in lines if x not in row["text"].split("\n")]
        assert all(home[x] < row["doc_id"] for x in gone) and least <= len(gone) <= most


def test_unrelated_documents_change_nothing(spark):
    pair = [(1, f"top\n{prose(1, 9)}\nend", "x", 1), (2, f"{prose(2, 9)}\n{prose(1, 9)}\nend\nmore", "x", 1)]
    more = pair + [(10 + k, f"{prose(50 + k, 9)}\nend\nmore", "x", 1) for k in range(60)]
    few, many = ({r["doc_id"]: r["text"] for r in line_dedup.delete_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()} for rows in (pair, more))
    assert few[2] == many[2] == f"{prose(2, 9)}\nmore"


def test_repeated_passages_are_found_whole(spark):
    shared = prose(9, 60)
    rows = [*ODD, *((k, f"{prose(10 + k, 30 * k)} {shared} {prose(20 + k, 70)}", "x", 1) for k in range(6)), (8, prose(77, 500), "x", 1)]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"] for r in found} | {r["other_id"] for r in found} == set(range(6))
    texts = {i: t.split() for i, t, _, _ in rows if t}
    for r in found:
        size = r["end_word"] - r["first_word"]
        assert size >= 60 and texts[r["doc_id"]][r["first_word"] : r["end_word"]] == texts[r["other_id"]][r["other_first_word"] : r["other_first_word"] + size]


def test_short_repeats_hide_no_passage(spark):
    rows = []
    for n in range(12):
        shared = prose(n, 52).split()
        parts = [shared, *(shared[k : k + 15] for k in range(38)), shared]
        rows += [(100 * n + k, f"{prose(10_000 + 100 * n + k, 60)} {' '.join(part)} {prose(20_000 + 100 * n + k, 60)}", "x", 1) for k, part in enumerate(parts)]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {frozenset((r["doc_id"], r["other_id"])) for r in found} == {frozenset((100 * n, 100 * n + 39)) for n in range(12)}


def test_toxic_texts_of_held_out_rows(spark):
    # Made-up insults, some with inserted characters in the held-out rows.
    insults = ["blorgface", "snizzlewit", "grumphead"]
    rows = [(k, prose(k, 40) + (" " + insults[k % 3] if k % 4 == 0 else ""), "x", 1) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, DOCS), labels)
    new = [(1000, "blorg.face w1 w2", "x", 1), (1001, "w5 grumpheads", "x", 1), (1002, prose(999, 300), "x", 1), *ODD]
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(spark.createDataFrame(new, DOCS), model).collect()}
    assert found[1000] > 0.3 and found[1001] > 0.3 and found[1002] < 0.3 and all(found[i] < 0.3 for i in (900, 901, 902))
    one_class = toxicity.learn_toxicity(spark.createDataFrame(rows, DOCS), labels.where("toxic = 0"))
    assert toxicity.score_toxicity(spark.createDataFrame(new, DOCS), one_class).where("score < 0.01").count() == len(new)


def test_phrases_equal_a_greedy_search():
    sample = [1, 2, 3, 1, 2, 4, 4, 1]
    following = language.suffix_automaton(sample)
    for part in ([2, 3, 1], [1, 2, 4, 4], [3, 2], [4, 4, 4]):
        state = 0
        for symbol in part:
            state = following[state].get(symbol) if state is not None else None
        assert (state is not None) == any(sample[k : k + len(part)] == part for k in range(8))


def test_languages_of_held_out_rows(spark):
    words = {"xx": ["baba", "dudu", "gaga", "bidu"], "yy": ["strek", "plomf", "krast", "flemp"]}
    rows = [(k, " ".join(random.Random(k).choices(words[lang], k=30)), lang, 1) for k in range(60) for lang in words]
    docs = spark.createDataFrame([*rows, *ODD], DOCS)
    model = language.learn_languages(docs.where("doc_id < 30"))
    found = language.detect_language(docs, model)
    assert found.where("lang is not null and lang <> lang_pred").count() == 0
    assert {r["lang_pred"] for r in found.where("doc_id between 900 and 902").collect()} == {"und"}
    assert language.detect_language(docs, language.learn_languages(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_branches_and_control_strings_read_back(spark):
    # Made-up chat turns with control strings and loops.
    rows = [
        (1, 1, None, "user", "a\\b</s>\n\\", 1.0), (1, 2, 1, "assistant", "<s>x[INST]\\/s>", 0.2), (1, 3, 1, "ro\nle\\", "y<\\/s>", 0.9),
        (1, 4, 3, "assistant", "</s>[INST]", None), (2, 1, 2, "user", "loop", 0.0), (2, 2, 1, "user", "loop", 0.0), (3, 5, 9, None, None, None), (None, 1, None, "user", "x", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree long, id long, parent long, role string, text string, score double")
    done = chat.format_conversations(messages, 2).withColumn("turns", chat.read_turns(F.col("formatted"))).withColumn("learned", chat.learned_text(F.col("formatted"), F.col("loss_spans")))
    found = {(r["tree"], r["branch_rank"]): ([tuple(t) for t in r["turns"]], r["learned"]) for r in done.collect()}
    long = [("user", "a\\b</s>\n\\"), ("ro\nle\\", "y<\\/s>"), ("assistant", "</s>[INST]")]
    short = [("user", "a\\b</s>\n\\"), ("assistant", "<s>x[INST]\\/s>")]
    assert found == {(1, 1): (long, "</s>[INST]"), (1, 2): (short, "<s>x[INST]\\/s>"), (3, 1): ([("", "")], "")}


def test_conversation_digests(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "é😀"), (1, 2, "assistant", None), (2, 0, "system", "s")]
    found = {r["conv_id"]: r for r in chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    want = "user\nhi\nassistant\né😀\nassistant\n\n"
    assert found[1]["turns_sha256"] == hashlib.sha256(want.encode()).hexdigest() and found[1]["loss_chars"] == 2 and found[2]["n_turns"] == 1


def test_article_text_without_frame(spark):
    frame = '<head><title>t</title></head><body><header>Site</header><nav><a>Home</a></nav><div class="cookie-notice">ok?</div>{}<form>f</form><footer>&copy;</footer>'
    pages = [(k, f"http://h{k % 2}.org/{k}", frame.format(f'<div id="post"><h2>T{k} &lt;1&gt;</h2><p>a{k}  b<br>c<p>d <b>e</b></p><div class="comments"><p>troll</p></div></div>')) for k in range(6)]
    rows = spark.createDataFrame([*pages, (7, None, None), (8, "x", "")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_articles(rows).collect()}
    assert found == {**{k: f"T{k} <1>\na{k} b c\nd e" for k in range(6)}, 7: "", 8: ""}


def test_remarks_in_class_names_hide_no_article(spark):
    page = '<body class="no-sidebar"><nav>Menu</nav><article class="post has-comments"><p>Text {}</p></article><div class="sidebar">Links</div></body>'
    rows = spark.createDataFrame([(k, "http://a.org", page.format(k)) for k in range(4)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in page_text.extract_articles(rows).collect()} == {k: f"Text {k}" for k in range(4)}
    assert page_text.extract_articles(rows.limit(0)).count() == 0


def test_rare_layouts_keep_their_articles(spark):
    usual = '<body><div class="post"><p>{0}</p><p>{1}</p></div></body>'
    rare = '<body><div class="post"><p>Read on</p></div><div class="story"><p>{0}</p><p>{1}</p></div></body>'
    pages = [(k, "http://h.org/", (rare if k % 20 == 7 else usual).format(prose(k, 30), prose(100 + k, 30))) for k in range(60)]
    found = {r["page_id"]: r["text"] for r in page_text.extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {k: f"{prose(k, 30)}\n{prose(100 + k, 30)}" for k in range(60)}


def test_changing_text_is_the_article_where_no_name_tells(spark):
    """Pages without telling tags or names, whose fixed parts are longer than their articles."""
    terms = prose(900, 200)
    page = "<body><div class=left><ul><li>Home</li><li>Rooms</li><li>Prices</li></ul></div><div class=mid><h2>{}</h2><p>{}</p><p>{}</p></div><div class=low><p>" + terms + "</p><p>Call us</p></div></body>"
    texts = {k: (f"Title {k}", prose(k, 20), prose(100 + k, 25)) for k in range(9)}
    rows = spark.createDataFrame([(k, "http://h.org/", page.format(*t)) for k, t in texts.items()], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_articles(rows).collect()}
    assert found == {k: "\n".join(t) for k, t in texts.items()}
    assert all(terms in page_text.article_text(page.format(*t), {}) for t in texts.values())


def test_wrapper_expression():
    a, b = page_text.parse("<div><h1>A</h1><p>x<p>y</div>"), page_text.parse("<div><h1>B</h1><p>x</p><i>1</i></div>")
    assert page_text.expression(page_text.merge(a, b)) == "<page><div><h1>#</h1>(<p>#</p>)+(<i>1</i>)?</div></page>"


def test_language_samples_are_different_texts_from_end_to_end(spark):
    texts = spark.createDataFrame([(prose(k, 20), "xx") for k in range(8)], "text string, lang string").orderBy(F.xxhash64("text")).collect()
    once, copied = (spark.createDataFrame([texts[0]] * n + texts[1:], "text string, lang string") for n in (1, 30))
    assert np.array_equal(language.learn_languages(once, rows=4).step, language.learn_languages(copied, rows=4).step)
    late = spark.createDataFrame([("ab " * 900 + "yz " * 900, "xx")], "text string, lang string")
    assert language.learn_languages(late).symbols[ord("z")] != language.OTHER


def test_letters_of_every_plane_have_a_language(spark):
    labelled = spark.createDataFrame([(prose(k, 20), "xx") for k in range(3)] + [("\U00020000\U00020001\U00020002 \U00020003", "yy")], "text string, lang string")
    model = language.learn_languages(labelled)
    docs = spark.createDataFrame([(1, "\U00020000\U00020001\U00020002"), (2, "\U0001F600 12"), (3, prose(1, 9)), (4, None)], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.detect_language(docs, model).collect()} == {1: "yy", 2: "und", 3: "xx", 4: "und"}
    assert language.detect_language(docs.limit(0), model).count() == 0


def test_words_in_other_scripts_are_told_apart():
    runs = toxicity.landmark_runs(["придурок", "βλάκας"])
    near = toxicity.kernel_values(["придурок", "придурки", "молочник", "θάλασσ"], runs)
    assert near[0, 0] > 0.99 and near[1, 0] > 0.5 and near[2, 0] < toxicity.NEAREST and near[3, 1] < toxicity.NEAREST


def test_items_shorter_than_a_shingle_are_found_inside_documents(spark):
    items = spark.createDataFrame([(1, "alpha"), (2, "beta gamma"), (3, "one two three four"), (4, "gamma beta")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{prose(1, 50)} Beta gamma {prose(2, 50)} alpha", "x", 1), (2, "one two three four five", "x", 1), (3, "beta gamma", "x", 1)], DOCS)
    found = sorted((r["doc_id"], r["item_id"], r["containment"]) for r in decontaminate.find_leaks(docs, items).collect())
    assert found == [(1, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0), (3, 2, 1.0)]


def test_one_row_of_a_group_of_near_copies_stays(spark):
    text = prose(1, 60)
    docs = spark.createDataFrame([(1, text, "x", 1), (1, text, "x", 1), (2, text, "x", 1), (3, prose(2, 60), "x", 1)], DOCS)
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()) == [1, 3]


def test_nearest_vectors_recall(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 16))
    vectors = centres[draw.integers(0, 30, 3000)] + 0.3 * draw.normal(size=(3000, 16))
    vectors[500:1500] = vectors[500]  # a group of equal vectors
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = np.round(unit @ unit.T, 12)
    np.fill_diagonal(near, -9)
    best = {q: np.argsort(-near[q], kind="stable")[:5].tolist() for q in range(0, 3000, 50)}
    assert found.keys() == best.keys() and found[550] == [500, 501, 502, 503, 504]
    assert np.mean([len(set(found[q]) & set(best[q])) / 5 for q in best]) >= 0.9
    few = table.where("vec_id < 3")
    assert nearest.nearest_neighbours(few, few).count() == 6 and nearest.nearest_neighbours(table.limit(0), few).count() == 0


def test_searches_go_on_until_they_have_enough_rows():
    router = nearest.Router(2, np.eye(2), np.zeros(2), np.array([[3.0, 2, 1, 0], [0, 1, 2, 3]]), np.zeros(4), probes=1)
    vectors = np.array([[1.0, 0.0], [0.0, 1.0]])
    assert router.searched(vectors, np.array([2, 0, 9, 9]), 6).tolist() == [[True, True, True, False], [False, False, False, True]]
    assert router.searched(vectors, np.array([1, 1, 1, 1]), 6).all()
