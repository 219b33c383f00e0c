"""Corpus operators against brute force, round trips and held-out labels.  All texts are made up for the tests."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest

from salesmart.llm import chat_format, decontamination, exact_dedup, html_text, near_duplicates, personal_data, quality, sentencepiece_bpe, substring_dedup, url_filters

DOCS = "doc_id long, text string, kept string, row int"  # the last two clash with names the operators use


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    long = prose(rng, 9000, 5000)
    base = [prose(rng, rng.randrange(1, 160), 5000) for _ in range(60)]
    shared = prose(rng, 60, 5000)
    near = base[3].split() + ["tail"] * 3
    return [*base, base[0], base[0].upper(), " ".join(near), "", None, long, long, f"{base[5]} {shared}", f"{shared} {base[6]}", "É é", "é É", "x" * 50_000]


def docs_of(table, texts):
    rows = [(i, t, "k", 1) for i, t in enumerate(texts)]
    return table([*rows, rows[2], (None, texts[4], None, None)], DOCS)


def test_exact_duplicates_equal_grouping(table, texts):
    found = exact_dedup.find_exact_duplicates(docs_of(table, texts)).select("row.doc_id", "row.text", "keep_id", "group_size", "kept").collect()
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = collections.defaultdict(list)
    for r in found:
        groups[fold(r.text)].append(r)
    assert len(found) == len(texts) + 2
    for rows in groups.values():
        assert {r.group_size for r in rows} == {len(rows)} and sum(r.kept for r in rows) == 1
        assert {r.keep_id for r in rows} == {max((r.doc_id for r in rows if r.doc_id is not None), default=None)}
    assert exact_dedup.drop_exact_duplicates(table([], DOCS)).columns == ["doc_id", "text", "kept", "row"]


def test_passages_that_repeat_are_removed(table, texts):
    docs = docs_of(table, texts)
    got = collections.Counter((r.doc_id, r.kept, r.n_words, r.n_removed) for r in substring_dedup.remove_repeated_passages(docs).collect())
    words = [(r.doc_id, re.findall(r"[^ \t-\r]+", r.text or "")) for r in docs.collect()]
    seen = collections.Counter(tuple(w[i : i + 35]) for _, w in words for i in range(len(w) - 34))
    want = collections.Counter()
    for doc, w in words:
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want[doc, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)] += 1
    assert got == want
    assert substring_dedup.remove_repeated_passages(table([], DOCS)).count() == 0


def test_crowded_anchors_give_the_same_result(table, texts, monkeypatch):
    docs = docs_of(table, texts)
    want = sorted(map(str, substring_dedup.remove_repeated_passages(docs).collect()))
    monkeypatch.setattr(substring_dedup, "CROWD", 0)
    assert sorted(map(str, substring_dedup.remove_repeated_passages(docs).collect())) == want


def test_near_duplicates_equal_brute_force(table):
    rng = random.Random(2)
    base = [prose(rng, 80, 3000).split() for _ in range(6)]
    texts = [" ".join(b) for b in base]
    for b in base[:3]:
        for _ in range(8):
            changed = list(b)
            for _ in range(rng.randrange(1, 4)):
                changed[rng.randrange(len(b))] = "changed"
            texts.append(" ".join(changed))
    texts += [texts[0], "", None, "one two", "one two"]
    got = {r.doc_id: (r.class_id, r.n_links, r.class_size) for r in near_duplicates.near_duplicate_classes(docs_of(table, texts).where("doc_id is not null").dropDuplicates(["doc_id"])).collect()}
    different = collections.defaultdict(list)
    for i, t in enumerate(texts):
        different[(t or "").lower()].append(i)
    sets = {t: {tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in different}
    near = {t: [u for u in different if u != t and sets[t] and len(sets[t] & sets[u]) >= 0.8 * len(sets[t] | sets[u])] for t in different}
    for t, own in different.items():
        group, todo = {t}, [t]
        while todo:
            new = [u for u in near[todo.pop()] if u not in group]
            group.update(new)
            todo += new
        members = [i for u in group for i in different[u]]
        assert all(got[i] == (max(members), len(near[t]), len(members)) for i in own)
    assert near_duplicates.drop_near_duplicates(table([], DOCS)).count() == 0


def test_near_duplicates_with_empty_blocks(table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 80)  # two blocks for each pair of texts
    rng = random.Random(4)
    texts = [t for _ in range(12) for t in [prose(rng, 80, 3000)] for t in (t, t + " tail")]
    found = near_duplicates.near_duplicate_classes(table(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id, r.n_links, r.class_size) for r in found} == {(i, i | 1, 1, 2) for i in range(24)}


def test_pages_with_a_common_template_are_no_candidates():
    rng = random.Random(11)
    template = prose(rng, 80, 9000)
    texts = [f"{template} {prose(rng, 75, 9000)}" for _ in range(400)]  # half of the words, a third of the similarity
    texts += [f"{texts[7]} tail", f"{texts[7]} tail end"]
    sketches = near_duplicates.signatures(texts)[0].astype(np.uint8)
    root = near_duplicates.likely_groups(sketches)
    assert {i for i in range(402) if np.sum(root == root[i]) > 1} == {7, 400, 401}


def test_crowded_bands_are_compared_in_blocks(table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BAND_TEXTS", 2)
    monkeypatch.setattr(near_duplicates, "PART_ROWS", 10)
    text = prose(random.Random(12), 80, 3000)
    docs = table([(i, text + " tail" * i) for i in range(9)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert {(r.class_id, r.class_size) for r in found} == {(8, 9)} and len(found) == 9


def test_one_near_duplicate_stays_under_repeated_or_missing_ids(table):
    rng = random.Random(6)
    versions, nameless = ([t, t + " tail", t + " end"] for t in (prose(rng, 80, 3000), prose(rng, 80, 3000)))
    docs = table([*((i, t) for i, t in zip((1, 7, 7), versions)), *((None, t) for t in nameless)], "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["7", "None"]


def test_contaminated_documents(table, texts):
    rng = random.Random(9)
    items = [(i, prose(rng, n, 9000)) for i, n in enumerate((6, 20, 45, 90))] + [(7, None), (8, "too short"), (None, prose(rng, 30, 9000))]
    planted = [texts[10] + " " + items[1][1].upper().replace(" ", "!! ") + " end", f"{texts[-10]} {items[3][1]}", items[0][1], prose(rng, 3000, 9000) + " " + items[4 + 2][1]]
    found = decontamination.find_contaminated(docs_of(table, [*texts, *planted]), table(items, "item_id long, text string")).collect()
    n = len(texts)
    assert {(r.doc_id, r.item_id) for r in found} == {(n, 1), (n + 1, 3), (n + 2, 0), (n + 3, None)}
    assert all(r.containment == 1 for r in found)
    kept = decontamination.drop_contaminated(docs_of(table, [*texts, *planted]), table(items, "item_id long, text string"))
    assert kept.count() == n + 2 and kept.columns == ["doc_id", "text", "kept", "row"]


def test_codec_equals_the_library():
    import sentencepiece

    model = sentencepiece_bpe.read_model()
    codec, library = sentencepiece_bpe.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    made = ["", "  ", " a", "a  b   c    d", "\n\t x", " ▁▁ é", "日本語 🙂🙂", "a" * 3000, "<s> </s> <0x0A>", "x" + " " * 37]
    made += ["".join(rng.choice("abetn ▁ 🙂é\n.12") for _ in range(rng.randrange(60))) for _ in range(2000)]
    for text in made:
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert codec.encode(text).tolist() == ids and codec.decode(ids) == library.decode(ids)


def test_encoding_tries_few_pieces_for_each_id():
    class Counted(dict):
        asked = 0

        def get(self, *key):
            self.asked += 1
            return super().get(*key)

    codec = sentencepiece_bpe.PieceCodec(sentencepiece_bpe.read_model())
    text = "understanding international transportation " * 2 + "abetnabetn" * 20
    codec.encode(text)
    codec.words, codec.older_words, codec.pairs = {}, {}, Counted(codec.pairs)
    assert len(codec.encode(text)) * 1.5 > codec.pairs.asked > 0


def test_frequent_words_stay_in_memory(monkeypatch):
    monkeypatch.setattr(sentencepiece_bpe, "KNOWN_WORDS", 6)
    codec = sentencepiece_bpe.PieceCodec(sentencepiece_bpe.read_model())
    encode_word, encoded = codec.encode_word, []
    monkeypatch.setattr(codec, "encode_word", lambda word: encoded.append(word) or encode_word(word))
    codec.encode(" ".join(f"the w{i}" for i in range(50)))
    assert len(encoded) == 51 and len(codec.words) <= 3


def test_encoded_documents_keep_their_columns(table, texts):
    rows = sentencepiece_bpe.encode_documents(docs_of(table, texts)).collect()
    assert all(r.decoded == (r.text or "") and len(r.token_ids) == 4 * r.n_tokens and r.asDict().keys() >= {"kept", "row"} for r in rows)


def test_quality_on_held_out_documents(table):
    rng = random.Random(3)
    good = [(i, prose(rng, rng.randrange(30, 300))) for i in range(200)]
    bad = [(i + 200, " ".join(f"{w.upper()}!!" for w in prose(rng, rng.randrange(30, 300)).split())) for i in range(100)]
    docs = table([*good, *bad, (None, None), (999, "")], "doc_id long, text string")
    labels = table([*((i, 1) for i, _ in good), *((i, 0) for i, _ in bad), (None, 1), (5, None)], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels)
    scored = docs.select("doc_id", quality.held_out().alias("out"), quality.quality_score(docs["text"], model).alias("score")).collect()
    out = [r for r in scored if r.out and r.doc_id < 300]
    assert len(out) > 30 and np.mean([(r.score >= 0.5) == (r.doc_id < 200) for r in out]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored)
    assert quality.keep_good_documents(docs, labels.limit(0)).count() == docs.count()


def test_base_personal_data_and_learnt_contexts(table):
    # Invented addresses and numbers.
    known = [(i, f"Some words, call +1 (555) 010-{1000 + i} or write to a{i}@mail.example.com today") for i in range(60)]
    odd = [(100, "please call 555-0100-77 soon"), (101, "256.1.1.1 and 10.0.0.1"), (102, None), (103, "4111 1111 1111 1111 🙂 a@b.co"), (104, "9" * 50_000), (105, "a@" + "b." * 20_000 + "c")]
    found = {r.id: (r.base, r.spans) for r in personal_data.find_personal_data(table([*known, *odd], "doc_id long, text string")).select(
        "row.doc_id", personal_data.written(personal_data.F.col("base")), personal_data.written(personal_data.F.col("spans"))).toDF("id", "base", "spans").collect()}
    assert found[0] == ("phone:17:34,email:47:66",) * 2
    assert found[100] == ("", "phone:12:23")
    assert found[101][0] == "ip:14:22" and found[102] == ("", "") and found[103][0] == "card:0:19,email:22:28"
    assert found[104] == ("", "") and found[105][0] == "email:0:40003"


def matched_by_python(text):
    """Base spans of a text, found with Python's own patterns."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    found = []
    for place, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in m[0] if d.isdigit()]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": max(map(int, re.findall("[0-9]+", m[0])), default=0) <= 255, "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), place, m.end(), kind))
    return ",".join(f"{kind}:{start}:{stop}" for start, _, stop, kind in sorted(found))


def spans_of(docs):
    found = personal_data.find_personal_data(docs)
    return {r.id: (r.base, r.spans) for r in found.select("row.doc_id", *(personal_data.written(found[c]) for c in ("base", "spans"))).toDF("id", "base", "spans").collect()}


def test_base_personal_data_equals_python(table):
    rng = random.Random(8)
    parts = ["1", "25", "256", ".", ".", "@", "a", "-", "+", " ", " ", "(", ")", "4111 1111 1111 1111", "🙂", "10.0.0.1", "+1 555 010 1000", "b.co", "x@y.zz", "\n"]  # invented
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(80))) for _ in range(1500)]
    texts.append(" ".join(rng.choice(parts[-8:]) for _ in range(60_000)))  # tens of thousands of matches in one text
    found = spans_of(table([*enumerate(texts), (0, texts[0])], "doc_id long, text string"))
    assert {i: base for i, (base, _) in found.items()} == {i: matched_by_python(t) for i, t in enumerate(texts)}
    assert spans_of(table([], "doc_id long, text string")) == {}


def test_contexts_find_values_that_are_mostly_unknown(table):
    # Invented numbers: few in a known format, many in a local one, and one that only a found value's other context leads to.
    known = [(i, f"dial +1 555 010 {1000 + i}") for i in range(6)]
    local = [(100 + i, f"dial 555-01-{10 + i}") for i in range(30)]
    further = [(200 + i, f"ring 555-01-{10 + i}") for i in range(30)] + [(300, "ring 777-01-99")]
    years = [(400 + i, f"in {1990 + i}") for i in range(30)] + [(500 + i, f"in +1 555 010 {2000 + i}") for i in range(6)] + [(600, "in 123-45-67")]
    spans = {i: s for i, (_, s) in spans_of(table([*known, *local, *further, *years], "doc_id long, text string")).items()}
    assert all(spans[i] == "phone:5:14" for i, _ in [*local, *further])
    assert spans[400] == spans[600] == ""


def test_chats_read_back(table):
    # Invented turns, some with the template's own control strings.
    turns = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", r"<\|im_start|> <|im_start|>"), (2, 0, "assistant", "first"), (3, 1, None, None), (3, None, "a\nb%0A", "x\n"), (None, 0, "user", "")]
    chats = chat_format.format_conversations(table(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in chats.withColumn("read", chat_format.read_turns(chats["formatted"])).collect()}
    assert [tuple(t) for t in rows[1].read] == [t[2:] for t in turns[:2]]
    assert [tuple(t) for t in rows[3].read] == [("a\nb%0A", "x\n"), ("", "")]
    assert {k: r.valid for k, r in rows.items()} == {1: True, 2: False, 3: False, None: False}
    assert [s.loss for s in rows[1].segments] == [False] * 4 + [True, False]


def test_main_text_without_site_templates(table):
    box = "<div><p>Join our list</p><a href=/x>Now</a></div>"
    page = "<html><body><nav><a>Home</a></nav><article><header><h1>T{0}</h1><i>by me</i></header><p>One &amp; {0}<br>two<p>Same line{1}<section class=comments><p>Nice</p></section></article><footer>f</footer>"
    rows = [(i, f"http://site.example/{i}", page.format(i, box)) for i in range(20)]
    rows += [(50, "http://other.example/", page.format(50, box)), (51, None, "<p>a</p>b<script>c</script>"), (52, "x", None)]
    got = {r.page_id: r.text for r in html_text.extract_main_text(table(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "T3\n\nOne & 3 two\n\nSame line"
    assert got[50] == "T50\n\nOne & 50 two\n\nSame line\n\nJoin our list\n\nNow"
    assert got[51] == "a\n\nb" and got[52] == ""


def test_templates_do_not_depend_on_the_size_of_a_host(table):
    page = "<title>{0}</title><div><p>Story {0}</p></div>{1}"
    rows = [(i, f"http://site.example/{i}", page.format(i, "<div><p>Notice</p></div>" if i < 12 else "")) for i in range(200)]
    rows += [(i, f"http://site.example/{i}", page.format("copied", "")) for i in range(200, 215)]
    got = {r.page_id: r.text for r in html_text.extract_main_text(table(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i if i < 200 else 'copied'}" for i in range(215)}


def test_a_story_under_many_addresses_is_no_template(table):
    story = "<div><div><p>The whole story, told in a few words.</p></div><p>Printed at {0}</p></div><div><p>Read our notice</p></div>"
    rows = [(i, f"http://site.example/{i}", story.format(i)) for i in range(12)]
    got = {r.page_id: r.text for r in html_text.extract_main_text(table(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"The whole story, told in a few words.\n\nPrinted at {i}" for i in range(12)}


def test_wrappers_do_not_hide_the_main_text():
    article = "<article><h1>Title</h1><p>The story itself.</p><section class=comments><article class=comment>Nice</article></section></article>"
    want = "Title\n\nThe story itself."
    read = lambda body: html_text.PageText(f"<html><body>{body}</body></html>").main_text()
    for wrapper in ("div class=has-sidebar", "div id=content-share", "div class=widget-content", "form", "my-widget class=widget"):
        wrapped = f"<{wrapper}>{{}}</{wrapper.split()[0]}>"
        assert read(wrapped.format(f"Search {article}<aside><article>Other</article></aside><div class=related><article>More</article></div>")) == want
        assert read(f"<a>Skip</a><form>Find{wrapped.format(article)}</form>") == want
        assert read(wrapped.format("<main><p>The story itself.</p></main>")) == "The story itself."
    assert read("<form><div>The story itself.</div></form>") == "The story itself."
    assert read("<p>The story itself.<span class=share>Share</span></p><div class=comments><article>Nice</article><article>Well said</article></div>") == "The story itself."


def test_list_entries_hold_for_their_time(table):
    entries = table([("l", "block", "bad.example", "add", "2024-01-10"), ("l", "block", "bad.example", "remove", "2024-02-01"), ("l", "allow", "bad.example/ok", "add", "2024-01-20"), ("l", "block", None, "add", "2024-01-01")],
                    "list_name string, action string, pattern string, change string, changed_at string")
    captures = [("http://www.bad.example/x", "2024-01-09", False), ("http://www.bad.example/x", "2024-01-10", True), ("http://www.bad.example/x", "2024-02-01", False),
                ("http://bad.example/ok/1", "2024-01-19", True), ("http://bad.example/ok/1", "2024-01-20", False), ("http://notbad.example/", "2024-01-15", False), (None, "2024-01-15", False), ("http://bad.example", None, False)]
    got = url_filters.filter_captures(table([*captures, captures[1]], "url string, fetched_at string, want boolean"), entries).collect()
    assert len(got) == 9 and all(r.blocked == r.want for r in got)


def test_case_counts_in_the_path_of_an_entry_alone(table):
    entries = table([("l", "block", "Bad.example/Spam", "add", "2024-01-10"), ("l", "block", "Other.example", "add", "2024-01-10"), ("l", "block", "other.example", "remove", "2024-01-20")],
                    "list_name string, action string, pattern string, change string, changed_at string")
    captures = [("http://BAD.example/Spam/1", True), ("http://bad.example/spam/1", False), ("http://other.example/", False)]
    got = url_filters.filter_captures(table([(u, "2024-02-01", w) for u, w in captures], "url string, fetched_at string, want boolean"), entries).collect()
    assert len(got) == 3 and all(r.blocked == r.want for r in got)


def test_entries_with_a_path_hold_for_subdomains_and_whole_folders(table):
    entries = table([("l", "block", p, "add", "2024-01-10") for p in ("a.example/spam/", "b.example/x//y")], "list_name string, action string, pattern string, change string, changed_at string")
    captures = [("http://a.example/spam/1", True), ("http://a.example/spam", True), ("http://www.a.example./spam/", True), ("http://a.example/spammer", False), ("http://b.example/x/y?z", True), ("http://b.example/x", False)]
    rows = table([(u, "2024-02-01", w) for u, w in captures], "url string, fetched_at string, want boolean")
    got = url_filters.filter_captures(rows, entries).collect()
    assert len(got) == 6 and all(r.blocked == r.want for r in got)
    assert url_filters.filter_captures(rows.limit(0), entries.limit(0)).count() == 0


def test_pipeline_keeps_whole_rows(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "odd")
    out = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    assert set(docs.columns) <= set(out.columns) and 0 < out.count() < docs.count()
    assert out.select(*docs.columns).exceptAll(docs).count() == 0
