"""URL judgements, quality rules and page texts."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cxtriage.llm import html_text, quality_rules, url_filter
from tests.llm.corpora import ODD_TEXTS, prose, table


def test_rules_fit_hosts_subdomains_and_the_longest_wins(spark):
    cases = {
        "http://a.ORG/x": ("a.org", "/x", "org/", "allow"),
        "https://m.example.org/es/1?q#f": ("m.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://x.com/de/9": ("x.com", "/de/9", "com/de/", "block"),
        "http://org": ("org", "", None, "allow"),
        "http://x.com?u=http://y.org/": ("x.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "mine", "mine") for u in cases], "url string, host string, other string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert found == cases
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_templates_learn_from_the_rules(spark):
    rules = [("block", f"shop.net/item/{i}") for i in range(1, 8)] + [("allow", "shop.net/news/")]
    urls = [f"http://shop.net/item/{i}" for i in range(1, 100)] + [f"http://shop.net/news/{i}" for i in range(60)] + ["http://shop.net/about"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = {r.url: r.verdict for r in url_filter.judge_urls(pages, rules=rules).collect()}
    # 80 to 99 and 8, 9 are labelled by no rule; their template is.
    assert found["http://shop.net/item/95"] == "block" and found["http://shop.net/about"] == "allow"


def test_deep_branches_with_opposite_labels_stay_apart(spark):
    deep = "shop.net/a/b/c/d/e/f"
    rules = [(verdict, f"{deep}/{name}/{i}") for verdict, name in (("block", "spam"), ("allow", "news")) for i in range(1, 9)]
    pages = spark.createDataFrame([(f"http://{deep}/{name}/{i}",) for name in ("spam", "news") for i in range(1, 100)], "url string")
    found = {r.url: r.verdict for r in url_filter.judge_urls(pages, rules=rules).filter("rule is null").collect()}
    assert found == {f"http://{deep}/{name}/{i}": verdict for verdict, name in (("block", "spam"), ("allow", "news")) for i in (9, *range(90, 100))}


def _tree_shares(pages, rules):
    """Every URL's share of blocked URLs in the template tree, one host and branch at a time."""
    def rule(host, path):
        fit = [(len(r), v) for v, r in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
        return max(fit)[1] if fit else None

    places, hosts = Counter(), Counter(host for host, _ in pages)
    for host, path in pages:
        places.update((host, i, s) for i, s in enumerate(path.split("/")[1:]))
    templates = [
        (host, *(s if places[host, i, s] > max(hosts[host] ** 0.5, hosts[host] / 100 - 1e-9) else "*" for i, s in enumerate(path.split("/")[1:])))
        for host, path in pages
    ]
    verdicts = [rule(*p) for p in pages]
    prior = verdicts.count("block") / sum(v is not None for v in verdicts)
    nodes = {}
    for template, verdict in zip(templates, verdicts, strict=True):
        for depth in range(1, len(template) + 1):
            n, blocked = nodes.get(template[:depth], (0, 0))
            nodes[template[:depth]] = (n + (verdict is not None), blocked + (verdict == "block"))
    steps = {k: math.floor(math.asin(math.sqrt((b + 10 * prior) / (n + 10))) * 16 / math.pi) for k, (n, b) in nodes.items() if n}
    out = []
    for template in templates:
        share = prior
        for depth in range(1, len(template) + 1):
            here = template[:depth]
            alike = [nodes[k] for k in steps if k[:-1] == here[:-1] and steps[k] == steps.get(here) and (depth > 1 or k == here)]
            n, blocked = sum(a for a, _ in alike), sum(b for _, b in alike)
            if n and abs(blocked / n - share) > 2 * math.sqrt((share * n + 0.5) * ((1 - share) * n + 0.5)) / n / math.sqrt(n):
                share = (blocked + 10 * share) / (n + 10)
        out.append(share)
    return out


def test_tree_equals_one_built_branch_by_branch(spark):
    pick = random.Random(8)
    rules = [("block", "a.net/user/b"), ("allow", "a.net/user/"), ("block", "a.net/shop/x/1"), ("allow", "b.net/"), ("block", "c.net/t1"), ("allow", "c.net/t3/4")]
    pages = []
    for _ in range(1500):
        kinds = [f"/user/{pick.choice('abcdefgh')}{pick.randint(0, 99)}/posts", f"/shop/{pick.choice('xyz')}/{pick.randint(0, 300)}", f"/t{pick.randint(0, 5)}/{pick.randint(0, 60)}", "/about"]
        pages.append((pick.choice(["a.net", "b.net", "c.net", "c.net"]), pick.choice(kinds)))
    table = spark.createDataFrame([(i, f"http://{h}{p}", "x") for i, (h, p) in enumerate(pages)], "page_id long, url string, names string")
    found = url_filter.judge_urls(table, rules=rules).orderBy("page_id").collect()
    assert [r.blocked_share for r in found] == pytest.approx(_tree_shares(pages, rules)) and {r.names for r in found} == {"x"}
    assert len({round(r.blocked_share, 6) for r in found}) > 4


def test_varying_segments_are_one_template_and_alike_branches_count_together(spark):
    users = spark.createDataFrame([("a.net", ["user", name, "posts"]) for name in "abcdefghij"], "host string, segments array<string>")
    assert sorted(url_filter.host_names(users).first().names) == ["0/user", "2/posts"]
    # Three blocked URLs say little about one section, but thirty about ten alike.
    sections = [("a.net", [f"s{i}"], True) for i in range(10) for _ in range(3)] + [("a.net", ["news"], False)] * 60
    shares = url_filter.template_shares(spark.createDataFrame(sections, "host string, template array<string>, blocked boolean"), 1 / 3)
    found = {r.template[0]: r.share for r in shares.collect()}
    assert all(found[f"s{i}"] == pytest.approx((30 + 10 / 3) / 40) for i in range(10)) and found["news"] < 0.1


def _measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics_equal_brute_force(spark):
    texts = [*ODD_TEXTS, "a b c a b c a", "x\n\nx\n x\n \nx", "a b c d a b c", "# $|<> 😀😀 a\x0bb", prose(1, 500) + "\n" + prose(1, 30)]
    found = quality_rules.measure_texts(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found] == [_measured(t) for t in texts]


def test_learnt_rules_reject_junk_only(spark):
    texts = [prose(i, 120) for i in range(240)] + [" ".join(w + "$$" for w in prose(i, 120).split()) for i in range(120)]
    measured = quality_rules.measure_texts(table(spark, texts))
    rules = quality_rules.learn_rules(measured.withColumn("bad", F.col("doc_id") >= 240))
    kept = {r.doc_id for r in quality_rules.apply_rules(measured, rules).filter("kept").collect()}
    assert kept == set(range(240)) and all(len(r) <= 3 for r in rules)
    assert quality_rules.learn_rules(measured.withColumn("bad", F.lit(False))) == []
    assert quality_rules.learn_rules(measured.limit(0).withColumn("bad", F.lit(False))) == []


# A made-up site: the same frame around texts of its own.
FRAME = '<html><head><title>t</title></head><body><nav>Menu</nav><div>Welcome back</div>{}<p>All rights</p><div class="user-comments"><div>nested</div>bad</div></body></html>'


def test_lines_shared_with_the_nearest_page_go(spark):
    pages = [(i, f"http://a.net/p/{i}", FRAME.format(f"<p>Own &eacute; &amp text\n {i // 2}<br>more</p>")) for i in range(6)]
    marked = "<body><p>out</p><article><header>h</header><h1>Head</h1><p>Same <b>text</b><p>two<script>var t='</p>';</script></article><footer>f"
    pages += [(10, "http://b.net/1", marked), (11, "http://b.net/2", marked.replace("two", "2")), (12, "http://c.net/", "<p>alone</p>"), (13, None, None), (14, "x", "")]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Own é & text {i // 2} more" for i in range(6))
    assert (found[10], found[11], found[12], found[13], found[14]) == ("Head\nSame text\ntwo", "Head\nSame text\n2", "alone", "", "")


def test_longest_common_subsequence():
    assert len(html_text.common_lines(list("abcbdab"), list("bdcaba"))) == 4
    assert html_text.common_lines(["x", "a", "y", "b"], ["a", "b"]) == {1, 3} and html_text.common_lines([], ["a"]) == set()


def _text(html):
    return html_text.main_text(html_text.page_lines(html))


def test_parts_that_hold_the_article_stay():
    article = "<article><p>Real text</article>"
    for start in ('div class="content with-sidebar"', 'main class="no-sidebar"', 'div class="sidebar"', "form", 'div data-id="menu"', "aside", 'section id="widget"'):
        name = start.split()[0]
        assert _text(f"<{start}>{article}</{name}><p>out</p>") == "Real text"
    assert _text('<div class="content with-sidebar"><p>Real text</p><div class="sidebar">no</div><div id="site-footer">no</div></div>') == "Real text"
    assert _text('<article class="related">Real text</article>') == _text('<div class="menu"><main>Real text</main></div>') == "Real text"
    # Comments and teasers are often marked as articles too.
    assert _text(f'{article}<div id="comments"><article>First!</article></div><template>{article}</template>') == "Real text"
    assert _text('<article>Real text<section class="comments"><article>First!</article></section></article>') == "Real text"
    assert _text('<article>Real text<article class="comments">First!</article>more</article>out') == "Real text\nmore"


def test_left_out_parts_end_where_html_ends_them():
    cases = {
        '<p class="notice">Note<p>Real text<p>more': "Real text\nmore",
        '<p class="notice">Note<div>Real text</div>': "Real text",
        '<div><p class="notice">Note</div>Real text': "Real text",
        '<ul><li class="ad">Buy<ul><li>now</ul><li>Real text</ul>more': "Real text\nmore",
        '<dl><dt class="ad">Buy<dd>Real text</dl>': "Real text",
        '<table><tr><td class="ad">Buy<table><tr><td>now</table><td>Real text<tr class="ad"><td>Buy<tr><td>more</table>end': "Real text\nmore\nend",
        "<div><aside>Buy</div>Real text": "Real text",
        '<span class="ad">Buy<b>now</span> Real</b> text': "Real text",
        "<head><title>t</title><body>Real text": "Real text",
        "<head><title>t</title>Real text": "Real text",
        '<div class="ad">Buy<p>now</div>Real text': "Real text",
    }
    assert {html: _text(html) for html in cases} == cases


def test_quotes_hold_values_only_after_an_equals_sign():
    cases = {
        "<article><p title=don't>Real text</p><p>more</p><p>it's</p></article>": "Real text\nmore\nit's",
        '<p class="a"">Real text': "Real text",
        """<p title="a>b" data-x='"' hidden>Real text<a href=x="y>more</a>""": "Real textmore",
        "<p>1 < 2 </ nothing>and <!x>more<!-- gone": "1 < 2 and more",
        "<p>Real text<a href=": "Real text",
    }
    assert {html: _text(html) for html in cases} == cases


@pytest.mark.parametrize("name", ["ad-slot", "share-buttons", "comment-list", "comments-section", "site-footer_2", "big nav"])
def test_names_that_begin_with_their_purpose_are_left_out(name):
    assert _text(f'<p>Real text</p><div id="{name}">Buy</div><div class="adapter with-{name.replace(" ", "-")}">more</div>') == "Real text\nmore"


@pytest.mark.parametrize("part", ["<a b=c ", "<!x", "</script ", "<script>", "<b>", "<i><b>", "</i><p>", '<a b="', "<div class=ad>", "<li>x", "<table><td>"])
def test_broken_markup_takes_time_in_proportion(part):
    start = time.process_time()
    _text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 8  # seconds for 1 MB, on a slow machine


def test_texts_do_not_depend_on_partitions(spark):
    # A made-up site without article marks: neighbours share lines, some pages are copies.
    pages = [(i, f"http://{'ab'[i % 7 == 0]}.net/{i // 3:03}", "".join(f"<p>line {(i // 2 + k) % 11}</p>" for k in range(4)) + f"<p>own {i // 4}</p>") for i in range(120)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = [{tuple(r) for r in html_text.extract_text(table.repartition(n)).collect()} for n in (1, 40)]
    assert found[0] == found[1] and len(found[0]) == 120
    assert len({text for *_, text in found[0]}) > 20


def test_a_page_loses_what_it_shares_with_either_neighbour(spark):
    pages = [(1, "http://a.net/1", "<p>x</p><p>one"), (2, "http://a.net/2", "<p>x</p><p>two</p><p>y"), (3, "http://a.net/3", "<p>three</p><p>y"), (4, "http://a.net/3", "<p>three</p><p>y")]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "one", 2: "two", 3: "three", 4: "three"}


def test_lines_that_a_neighbour_marks_as_its_menu_or_notice_go(spark):
    # Made-up pages of one site; every second one tells what its parts are for.
    named = "<nav><a>Home</a></nav><p>{0}</p><aside>Get our app</aside><footer>All rights</footer>"
    plain = "<p>Home</p><p>{0}</p><div>Get our app</div><p>All rights</p>"
    article = "<article><p>{0}</p><div>Get our app</div></article>"
    bodies = [named, plain, named, article, named]
    pages = [(i, f"http://a.net/{i}", body.format(f"The whole story {i}")) for i, body in enumerate(bodies)]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"The whole story {i}" for i in range(5)}


def test_titles_that_neighbours_link_to_stay(spark):
    # Made-up pages with links to those before and after them, above and below the story.
    links = "<nav><p><a>Title {1}</a></p><p><a>Title {2}</a></p></nav>"
    plain = links + "<h1>Title {0}</h1><p>The whole story {0}</p>" + links
    marked = links + "<article><div><h1>Title {0}</h1></div><p>The whole story {0}</p></article>" + links
    pages = [(i, f"http://{'ab'[i // 5]}.net/{i}", (plain, marked)[i // 5].format(i, i - 1, i + 1)) for i in range(10)]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\nThe whole story {i}" for i in range(10)}


def test_boxes_that_neighbours_share_are_no_part_of_an_article(spark):
    # Made-up pages; no name tells what the boxes are for.
    bodies = {
        1: "<p>one</p><p>quoted</p><div class=x7><p>Get our app</p></div><p>end of one",
        2: "<p>two</p><p>quoted</p><div class=x7><p>Get our app</p></div><p>end of two",
        3: "<h1>three</h1><div><p>The same report in full</p></div>",
        4: "<h1>four</h1><div><p>The same report in full</p></div>",
    }
    pages = [(i, f"http://a.net/{i}", f"<div>menu</div><article>{body}</article>") for i, body in bodies.items()]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "one\nquoted\nend of one", 2: "two\nquoted\nend of two", 3: "three\nThe same report in full", 4: "four\nThe same report in full"}


def _common_length(a, b):
    lengths = [0] * (len(b) + 1)
    for x in a:
        before = lengths[:]
        for j, y in enumerate(b):
            lengths[j + 1] = before[j] + 1 if x == y else max(before[j + 1], lengths[j])
    return lengths[-1]


def test_common_lines_equal_brute_force_and_repeats_are_quick():
    pick = random.Random(3)
    for _ in range(400):
        a, b = (pick.choices("abcd", k=pick.randint(0, 20)) for _ in range(2))
        common = [a[i] for i in sorted(html_text.common_lines(a, b))]
        rest = iter(b)
        assert len(common) == _common_length(a, b) and all(x in rest for x in common)
    start = time.process_time()
    assert len(html_text.common_lines(["x", *"0" * 20_000], ["0"] * 20_000 + ["y"])) == 20_000
    assert time.process_time() - start < 8
