"""Each corpus operator against a plain statement of its result, on small rows with odd ones among them."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from migrascope.llm import bpe, grammar, jaccard, pieces, quality, secrets, splitters, templates, toxicity, wrapper
from migrascope.llm.components import connected_components

SCHEMA = "doc_id long, text string"
ODD = [(None, None), (1, ""), (1, ""), (2, None), (3, " \n"), (4, "one"), (4, "one")]


def words(pick, n, kinds=50_000):
    return [f"w{pick.randrange(kinds)}" for _ in range(n)]


def test_components(spark):
    pick = random.Random(1)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 440)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {n: c for n, c in root.items() if any(n in l and l[0] != l[1] for l in links)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def linked_groups(rows, size, percent):
    sets, root = {}, {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
        root[i] = i
    for _ in range(6):
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_marks_keep_all_members(spark, monkeypatch):
    docs, ids = spark.range(-500, 20_000), spark.range(-500, 20_000, 7)
    kept = {r.id for r in jaccard._marked(docs, ids).collect()}
    assert kept >= {r.id for r in ids.collect()} and len(kept) < 3000
    monkeypatch.setattr(jaccard, "MARKS", 64)  # full table: nothing is sifted out, nothing is lost
    assert jaccard._marked(docs, ids).count() == 20_500


@pytest.mark.parametrize("pivots", [64, 3])
def test_near_duplicates(spark, monkeypatch, pivots):
    monkeypatch.setattr(jaccard, "PIVOTS", pivots)  # few pivots: regions are divided and joined again
    pick, rows = random.Random(3), [(900, ""), (901, None), (902, "a b"), (903, "A  b"), (904, "a")]
    for family in range(4):
        base = words(pick, 120)
        for copy in range(14):
            text = list(base)
            for at in pick.sample(range(120), pick.choice([0, 1, 2, 3, 5])):
                text[at] = f"x{pick.randrange(10**6)}"
            rows.append((family * 20 + copy, " ".join(text)))
    got = jaccard.near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == linked_groups(rows, 4, 85)


def test_groups_that_are_largest_at_different_levels_still_meet(spark, scratch, monkeypatch):
    monkeypatch.setattr(jaccard, "PIVOTS", 3)
    pick, texts = random.Random(0), [[f"w{k}" for k in range(40)]]
    while len(texts) < 30:  # each text is an edit of an earlier one
        text = list(pick.choice(texts))
        text[pick.randrange(40)] = f"x{pick.randrange(10**6)}"
        texts.append(text)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    assert {group for _, group in linked_groups(rows, 4, 80).values()} == {0}
    cells = jaccard._with_sets(spark.createDataFrame([(1, *r) for r in rows], "region long, id long, text string"), 4)
    groups = connected_components(jaccard._region_links(cells, 80, scratch)).collect()
    assert {r.node: r.component for r in groups} == dict.fromkeys(range(30), 0)


def test_near_duplicates_of_odd_rows(spark):
    got = jaccard.near_duplicates(spark.createDataFrame(ODD, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [
        (0, 0, 0), (1, 0, 1), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (4, 1, 4)
    ]
    assert jaccard.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shards(spark, scratch):
    pick = random.Random(4)
    rows = ODD + [(i, " ".join(words(pick, pick.randrange(1, 80)))) for i in range(10, 900)] + [(i, "copied " * 20) for i in range(900, 1400)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("slot", F.lit("old"))
    got = splitters.write_shards(docs, 6, f"{scratch}/shards").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == sorted((i or 0, t or "") for i, t in rows)
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(6)]
    assert max(sizes) < 1.05 * min(sizes)
    for s in range(6):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))
    assert splitters.write_shards(spark.createDataFrame([], SCHEMA), 6, f"{scratch}/none").count() == 0


def test_copies_stay_in_one_shard_however_small_the_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(splitters, "RANGE_BYTES", 500)
    rows = [(i, f"text {i} " * 20) for i in range(600)] + [(i, "copied " * 20) for i in range(600, 650)]
    clashing = {c: F.lit(c) for c in ("mark", "range", "piece", "place", "first_slot", "key", "record", "size")}
    got = splitters.write_shards(spark.createDataFrame(rows, SCHEMA).withColumns(clashing), 3, f"{scratch}/shards").collect()
    assert len({r.shard for r in got if r.doc_id >= 600}) == 1 and len(got) == 650
    assert all(r.mark == "mark" and r.record == "record" and r["range"] == "range" for r in got)
    for s in range(3):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    whole = splitters.write_shards(spark.createDataFrame([(i, "copied") for i in range(900)], SCHEMA), 3, f"{scratch}/one")
    assert {r["count"] > 200 for r in whole.groupBy("shard").count().collect()} == {True}  # one text alone: spread evenly


def test_secrets(spark):
    # All credentials here are made up for the test.
    key, digits = "AKIA" + "Q7" * 9, "0123456789abcdef" * 2
    text = f'é password: "hunter22" token=abc {key} {digits} Secret = x1y2z3w4'
    docs = spark.createDataFrame([*ODD, (9, text)], SCHEMA)
    rows = secrets.find_secrets(docs).collect()
    assert len(rows) == 8 and all(r.secrets == [] for r in rows if r.doc_id != 9)
    found = next(r.secrets for r in rows if r.doc_id == 9)
    assert [(s.kind, text[s.start : s.end]) for s in found] == [
        ("assign", 'password: "hunter22'), ("access", key), ("hex", digits), ("assign", "Secret = x1y2z3w4")
    ]
    masked = secrets.find_secrets(docs).where("doc_id = 9").select(secrets.mask_secrets(F.col("text"), F.col("secrets"))).first()[0]
    assert masked == 'é <assign>" token=abc <access> <hex> <assign>'


def test_trigram_queries():
    assert secrets.trigram_query("[0-9a-f]+") == []
    assert secrets.trigram_query("AKIA[A-Z]+") == [[{"aki", "kia"}]]
    assert secrets.trigram_query("(abc|xyz)+q") == []
    assert secrets.trigram_query("ab?cd") == [[{"abc", "bcd"}, {"acd"}]]


def test_contamination(spark):
    question = "If Anna has 12 apples and gives Peter 5 kg of them every single morning, how many apples does Anna still own after 3 days?"
    changed = question.replace("Anna", "Maria").replace("12", "40").replace("Peter", "Tom").replace(" 5 ", " 7 ")
    docs = [(5, f"Some words before. {question} And after."), (6, changed), (7, "Nothing of the kind is said in this one here, none at all."), *ODD]
    items = spark.createDataFrame([(1, question), (2, None), (3, "short")], "item_id long, text string")
    got = templates.find_contamination(spark.createDataFrame(docs, SCHEMA), items).collect()
    assert {(r.doc_id, r.item_id, r.changed_values) for r in got} == {(5, 1, False), (6, 1, True)}
    assert templates.find_contamination(spark.createDataFrame([], SCHEMA), items).count() == 0


def test_contamination_by_items_without_windows(spark):
    items = [(1, "What is the capital of France?"), (2, "Yes."), (3, "7 + 12 - 5 = 14, 3 * 9 = 27, 100 / 4 = 25 and 6 * 6 = 36"), (4, None), (5, ""), (None, "Is this one asked?")]
    docs = [
        (1, "They asked: what is the CAPITAL of France? Nobody knew."), (2, "What is the capital of Spain?"), (3, "Yes, of course"), (4, " yes "),
        (5, f"So {items[2][1]}."), (6, items[2][1].replace("27", "28")), (7, "What is the capital"), (8, "of France?"), (9, "Is this one asked?"), *ODD[:3],
        (10, "word " * 300_000 + items[0][1]),
    ]
    got = templates.find_contamination(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1.0, False), (4, 2, 1.0, False), (5, 3, 1.0, False), (10, 1, 1.0, False)]


def test_contamination_by_several_forms_of_one_item(spark):
    question = "If Anna has 12 apples and gives Peter 5 kg of them every single morning, how many apples does Anna still own after 3 days?"
    changed = question.replace("Anna", "Maria").replace("12", "40").replace("Peter", "Tom").replace(" 5 ", " 7 ").replace("3", "9")
    again = changed.replace("Maria", "Olga").replace("40", "66").replace("Tom", "Hans").replace("every single", "every other single")
    drill = "then the red train to Rome leaves at 7 and so " * 2 + "then the red train to Oslo leaves at 9 and so on it goes"
    docs = [(1, f"{question} {changed}"), (2, f"{changed} Now the next one. {again}"), (3, f"We read: {drill}"), (4, changed)]
    items = spark.createDataFrame([(1, question), (2, drill)], "item_id long, text string")
    got = templates.find_contamination(spark.createDataFrame(docs, SCHEMA), items).collect()
    assert {(r.doc_id, r.item_id, r.changed_values) for r in got} == {(1, 1, False), (2, 1, True), (3, 2, False), (4, 1, True)}
    assert all(r.coverage > 0.8 for r in got)


@pytest.mark.parametrize("learn, score", [(toxicity.learn_toxicity, toxicity.score_toxicity), (quality.learn_quality, quality.score_quality)])
def test_classifiers(spark, learn, score):
    pick = random.Random(6)
    rows = [(" ".join(words(pick, 60, 3000) + ["zzbad zzworse"] * (40 * (i % 2))), i % 2) for i in range(400)]
    model = learn(spark.createDataFrame(rows[:300], "text string, label int"))
    tested = spark.createDataFrame([(i, t, None) for i, (t, _) in enumerate(rows[300:])], "i int, text string, score string")
    right = sum((r.score > 0.5) == bool(r.i % 2) for r in score(tested, model).collect())
    assert right >= 95
    odd = [r.score for r in score(spark.createDataFrame(ODD, SCHEMA), model).collect()]
    assert len(odd) == 7 and all(0 <= s <= 1 for s in odd)
    untaught = learn(spark.createDataFrame([], "text string, label int"))
    assert score(spark.createDataFrame(ODD, SCHEMA), untaught).count() == 7


def test_pieces_are_matches_of_the_pattern():
    import regex

    pick = random.Random(7)
    texts = [None, "", "it's we'll", "a  b", " 's ''s", *("".join(pick.choices("a's \n1é.tvrel", k=20)) for _ in range(3000))]
    data, cuts, rows = pieces.split_pieces(pa.array(texts, pa.string()))
    raw = data.tobytes()
    for i, text in enumerate(texts):
        assert [raw[cuts[k] : cuts[k + 1]].decode() for k in range(rows[i], rows[i + 1])] == regex.findall(pieces.PATTERN, text or "")


def test_byte_pairs(spark):
    import tiktoken

    tokens = [bytes([b]) for b in range(256)] + [b"th", b"he", b"the", b" the", b"in", b"ing", b"\xc3\xa9", b"aa", b"aaa"]
    ranks = {t: i for i, t in enumerate(tokens)}
    reference = tiktoken.Encoding("small", pat_str=pieces.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = ODD + [(10, "the thing in the café aaaaa aaaa"), (11, "\x00 é\n\n the"), (12, "ab " * 9000), (13, "a" * 100_000), (14, "thingaheaa" * 80)]
    rows += [(20 + i, f"the ting{i} aathe the ting{i % 3}") for i in range(40)]  # some pieces in several tasks
    got = bpe.encode_texts(spark.createDataFrame(rows, SCHEMA), ranks).collect()
    want = [(i or 0, reference.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows]
    assert sorted((r.doc_id or 0, np.frombuffer(r.token_ids, np.uint32).tolist(), bytes(r.decoded)) for r in got) == sorted(want)


def test_byte_pairs_need_one_python_worker_for_each_task(spark):
    coded = bpe.encode_texts(spark.createDataFrame(ODD, SCHEMA), {bytes([b]): b for b in range(256)})
    plan = coded._jdf.queryExecution().sparkPlan().toString()
    assert re.findall("MapInArrow|Exchange", plan) == ["MapInArrow", "Exchange", "MapInArrow"]


def test_plans_of_byte_pairs_do_not_spell_out_the_vocabulary(spark):
    ranks = {bytes([b]): b for b in range(256)} | {b"%05d" % i: 256 + i for i in range(20_000)}
    coded = bpe.encode_texts(spark.createDataFrame(ODD, SCHEMA), ranks)
    plan = coded._jdf.queryExecution().toString()  # the driver keeps such a text of every query
    assert len(plan) < 50_000
    assert "AS held" not in coded._jdf.queryExecution().sparkPlan().toString()  # no row carries a copy of the tables


def test_grammar_round_trip():
    pick = np.random.default_rng(8)
    for ids in (np.zeros(0, int), np.array([7]), np.full(5000, 3), pick.integers(0, 9, 20_000), np.tile(pick.integers(0, 50_000, 700), 90)):
        rules, lengths, sequence = grammar.compress(ids)
        assert (grammar.expand(rules, lengths, sequence) == ids).all()
        if len(ids) > 2000:
            assert len(sequence) < len(ids) and (grammar.expand(rules, lengths, sequence, 1234, 1300) == ids[1234:1300]).all()


def test_token_files(spark, scratch):
    """Ids, places and order equal those of the tokenizers library, for long and repeated texts too."""
    tokenizers = pytest.importorskip("tokenizers")
    model = tokenizers.models.BPE({chr(c): i for i, c in enumerate([*range(33, 127), 288, 266, 265, 195, 169])} | {"th": 99, "the": 100}, [("t", "h"), ("th", "e")])
    tokenizer = tokenizers.Tokenizer(model)
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(f"{scratch}/tokenizer.json")
    rows = [(5, "the thing " * 50_000), (3, "one more"), (3, "one more"), (8, ""), (9, None), (7, "t" * 70_000), *((i, f"the {i % 5} other") for i in range(20, 400))]
    files = grammar.write_token_files(spark.createDataFrame(rows, SCHEMA), f"{scratch}/tokenizer.json", f"{scratch}/files")
    got = sorted((r.start, r.doc_id, np.frombuffer(r.token_ids, np.uint32).tolist()) for r in grammar.read_token_files(files).collect())
    start, want = 0, []
    for i, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((start, i, ids))
        start += len(ids)
    assert got == want
    assert grammar.read_token_files(grammar.write_token_files(spark.createDataFrame([], SCHEMA), f"{scratch}/tokenizer.json", f"{scratch}/none")).count() == 0


def test_sections_named_after_their_contents_stay(spark):
    page = "<article><h2 id='search-methods'>How {0}</h2><section id='discussion'><p id='notice'>Said {0}</p></section><div id='comments'>Nice {0}</div></article>"
    rows = [(i, "http://a.example/", page.format(i), "h", "p") for i in range(8)]
    table = spark.createDataFrame(rows, "page_id int, url string, html string, host string, page string")
    got = wrapper.extract_text(table.withColumns({c: F.lit(c) for c in ("template", "varying")})).collect()
    assert {r.page_id: r.text for r in got} == {i: f"How {i} Said {i}" for i in range(8)}
    assert {(r.host, r.page, r.template) for r in got} == {("h", "p", "template")}


def test_page_text(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><a>Menu</a></nav><div>Our shop is open</div>"
        "<div class='x'><h1>Head {0}</h1><p>Caf&eacute; &amp; <b>more</b>\n {0}<p>End<br>line</div><div class='comments'>Nice {0}</div></body>"
    )
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(30)]
    rows += [(50, None, None), (51, "x", ""), (52, "http://b.example", "<article>Only <i>th</i>is</article><p>other")]
    got = {r.page_id: r.text for r in wrapper.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[7] == "Head 7 Café & more 7 End line" and len(got) == 33
    assert (got[50], got[51], got[52]) == ("", "", "Only this")


def test_page_text_by_template_inside_and_outside_the_article(spark):
    page = "<body><div class='top'>Since 1990</div><div class='lead'>{0}</div><article><p>{1}</p><div>Tell your friends</div></article><div class='ad'>{2}</div>"
    rows = [(i, f"http://a.example/{i}", page.format(f"Lead {i}", f"Story {i}", i)) for i in range(6)]
    rows += [(i, f"http://b.example/{i}", f"<article><p>One story</p></article><div class='ad'>{i}</div>") for i in range(10, 40)]
    got = {r.page_id: r.text for r in wrapper.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"Lead {i} Story {i}" for i in range(6)} | dict.fromkeys(range(10, 40), "One story")


def test_pages_with_odd_marks_and_deep_trees(spark):
    deep = "<div>" * 5000 + "<p>deep text</p>" + "</div>" * 5000
    pages = ["<article><p>one</p><![foo[x]]><p>two</p></article>", "<p>a</p><![", f"<article>{deep}</article>", f"<article>{deep}<p>more</p></article>"]
    table = spark.createDataFrame([(i, "http://deep.example.org/", p) for i, p in enumerate(pages * 4)], "page_id long, url string, html string")
    got = {r.page_id % 4: r.text for r in wrapper.extract_text(table).collect()}
    assert got[0].startswith("one") and got[0].endswith("two") and got[2] == "deep text" and got[3] == "deep text more"


def test_secrets_beside_long_runs_of_letters(spark):
    text = "z" * 1_000_000 + " ftp://me:hidden@host b://"  # made-up login
    rows = spark.createDataFrame([(1, text, "x", "y")], "doc_id long, text string, suspected string, posted_key string")
    spans = secrets.find_secrets(rows).first().secrets
    assert [(s.kind, text[s.start : s.end]) for s in spans] == [("url_login", "ftp://me:hidden@")]
