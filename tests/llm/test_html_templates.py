"""Tests for HTML template inference and main text extraction on synthetic pages."""

import re
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from nearkin.llm import dataflow
from nearkin.llm.html_slots import fill_slots, find_class_placements
from nearkin.llm.html_templates import infer_templates, extract_main_text
from nearkin.llm.html_tokens import CLOSE, OPEN, tokenize
from tests.frames import table
from tests.llm.made_up import collect_by_id, prose, with_clashing_columns, word

PAGE_SCHEMA = "page_id bigint, url string, html string"
FRAGMENTS = "<p> </p> <div> </div> <li> <td> </tr> <b> </b> <a> </body> <nav> </nav> < x &".split()


def make_article(number):
    return [
        f"Title {number}",
        *(
            prose(f"{number} {i}", 2 if number == 3 else 60)
            for i in range(1 + number % 3)
        ),
    ]


def semantic_page(number):
    title, *paragraphs = make_article(number)
    comments = "".join(
        f"<article><p>{prose(-i - number, 300)}</p></article>"
        for i in range(number % 4)
    )
    return (
        f"<!DOCTYPE html><html><head><title>{title}</title><script>x = '</p>' < 1</script></head>"
        f"<body class='has-sidebar'><header><h1>The site</h1></header><nav><a href=/{number}>Next</a></nav>"
        f"<main><article><header><h1>{title}</h1></header><div class='adBox'>{prose(number, 9)}</div>"
        f"<div class=text><p>{'<p>'.join(paragraphs)}</div><form><p>Rate {number}</p></form></article>"
        f"<section id=comments>{comments}</section></main><aside>{prose(number, 200)}</aside><footer>{number}</footer>"
    )


def unlabelled_page(number):
    """Build a page with no semantic markup and a boilerplate notice inside the article."""
    title, *paragraphs = make_article(number)
    comments = "".join(
        f"<div class=u><h4>r{i}</h4><p>{prose(-i - number, 25)}</p></div>"
        for i in range(number % 4)
    )
    return (
        f"<div class=q><ul><li><a href=/>Home</a><li><a href=/{number}>{prose(number, 500)}</a></ul></div>"
        f"<div class=r><p>{prose('about', 400)}</p><p>{prose(number, 20)}</p></div>"
        f"<div class='s{number}'><h1>{title}</h1><p>Join our list.</p><p>{'</p><p>'.join(paragraphs)}</p></div>"
        f"<div class=t>{comments}</div><div class=v>Page {number} of many</div>"
    )


LAYOUTS = [
    "<div class=content-sidebar-wrap><article>{head}{lead}{body}</article><div class=sidebar>{links}</div></div>",
    "<article class='post comments-open'>{head}{lead}{body}</article><div class=ad>{advert}</div>",
    "<main><div class='widget Blog'><article>{head}{lead}{body}</article></div></main>",
    "<article>{head}{lead}<section id=related-work>{body}</section></article>",
    "<div class=story>{head}<div class=lead>{lead}</div><div class=text>{body}</div></div><div class=k>{remarks}</div>",
    "<div class=top>{head}{lead}</div><div class=text>{body}</div><div class=promo>{advert}</div>",
    "<article>{head}{lead}{body}</article><div class=kommentare>{remarks}</div>",
    "{head}<div class=tools>{links}</div><div class=text>{lead}{body}</div><div class=k>{remarks}</div>",
]


def render_page(layout, number):
    """Return a page's HTML and expected article text. All pages share the same mid-article heading."""
    lead, *body = (
        prose(f"{number} {i}", n_words) for i, n_words in enumerate([30, 40, 40])
    )
    comments = (
        f"<div class=eintrag><b>r{i}</b><p>{prose(i + 9 * number, 70)}</p></div>"
        for i in range(3 + number % 4)
    )
    parts = {
        "head": f"<h1>Title {number}</h1>",
        "lead": f"<p>{lead}</p>",
        "body": f"<h2>Related work</h2><p>{'</p><p>'.join(body)}</p>",
        "links": "".join(
            f"<li><a href=/{i}>{prose(number + i, 4)}</a></li>" for i in range(5)
        ),
        "advert": prose(f"advert {number}", 12),
        "remarks": "".join(comments),
    }
    return layout.format(**parts), " ".join(
        [f"Title {number}", lead, "Related work", *body]
    )


def without_names(html):
    return re.sub(
        "(class|id)=('.*?'|[^ >]+)",
        lambda match: f"{match[1]}={word(zlib.crc32(match[2].encode()))}",
        html,
    )


def extract_without_template(html):
    return " ".join(
        slot.text for slot in fill_slots(tokenize(html), {}) if slot.is_main
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain  words", "plain words"),
        ("<p>a<b>b</b>c<br>d\n\t e</p><p>f", "abc d e f"),
        (
            "<P TITLE='a>b'>&lt;p&gt; &amp;amp; &#x41;&copy;&nbsp;z 1 < 2</P>",
            "<p> &amp; A© z 1 < 2",
        ),
        ("<p><b>open<br><p>next</i></div> one</p><!-- <p>no", "open next one"),
        (
            "<p>a<span hidden>x</span><button>y</button> b<style>p{}</style><svg/> c<script>never ends",
            "a b c",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul></article>",
            "a b c d e",
        ),
        (
            "<h1>Head</h1><div class=x><div class=p>one two</div><div class=p>three</div></div>",
            "Head one two three",
        ),
        ("<form><p>menu</p><main><p>kept</p></main></form>", "kept"),
        ("<nav>only a menu</nav>", ""),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(10),
)
def test_extracts_text_without_template(html, text):
    assert extract_without_template(html) == text


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_tokens_are_balanced_for_arbitrary_markup(fragments):
    tokens, stack = tokenize("".join(fragments)), []
    for token in tokens:
        if token.kind == OPEN:
            stack.append(token.role)
        elif token.kind == CLOSE:
            assert stack.pop() == ~token.role
    assert not stack and fill_slots(tokens, {}) is not None


def test_class_placements_exclude_unordered_and_interleaved_classes():
    classes = {1: ([1, 2, 3], 9), 2: ([10, 11], 9), 3: ([20, 21], 5), 4: ([30, 31], 9)}
    candidates = {
        role: {"class_id": key, "pages": pages}
        for key, (roles, pages) in classes.items()
        for role in roles
    }
    page_roles = [1, 20, 2, 21, 10, 99, 11, 10, 11, 30, 30, 31, 31, 3]
    assert list(find_class_placements(page_roles, candidates)) == [
        (1, [1, 2, 3], None),
        (2, [10, 11], 2),
    ]


def test_tokens_with_equal_occurrence_vectors_form_nested_classes(spark):
    pages = table(
        spark,
        [(i, f"http://b.example/{i}", unlabelled_page(i)) for i in range(12)],
        PAGE_SCHEMA,
    )
    sample_tokens = tokenize(unlabelled_page(3))
    role_labels = {
        token.role: token.text or "/" * (token.kind == CLOSE) + token.tag
        for token in sample_tokens
    }
    classes = defaultdict(list)
    template = infer_templates(pages).orderBy("position").collect()
    for row in template:
        classes[row.class_id, role_labels.get(row.parent_role)].append(
            role_labels[row.role]
        )
    [root] = [tokens for (_, parent), tokens in classes.items() if parent is None]
    assert (
        root[:4] == ["body", "div", "ul", "Home"]
        and "Join our list." in root
        and root[-1] == "/body"
    )
    nested = [
        (parent, tokens)
        for (_, parent), tokens in classes.items()
        if parent is not None
    ]
    assert ("div", ["div", "h4", "/h4", "p", "/p", "/div"]) in nested

    role_counts = [
        Counter(token.role for token in tokenize(unlabelled_page(i))) for i in range(12)
    ]
    vectors = {
        (row.class_id, tuple(counts[row.role] for counts in role_counts))
        for row in template
    }
    assert len(vectors) == len(dict(vectors)) == len({vector for _, vector in vectors})


def test_template_extracts_article_regardless_of_css_class_names(spark):
    sites = [
        (transform(layout), count)
        for layout in LAYOUTS
        for transform in (str, without_names)
        for count in (2, 20)
    ]
    pages = [
        (f"//h{host}/{i}", *render_page(site[0], i))
        for host, site in enumerate(sites)
        for i in range(site[1])
    ]
    actual = collect_by_id(
        extract_main_text(
            table(
                spark, [(key, *page[:2]) for key, page in enumerate(pages)], PAGE_SCHEMA
            )
        )
    )
    assert actual == {
        key: (key, url, text, True) for key, (url, _, text) in enumerate(pages)
    }


@pytest.mark.parametrize("broadcast_bytes", [dataflow.BROADCAST_BYTES, 0])
def test_extracts_articles_across_host_types(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(dataflow, "BROADCAST_BYTES", broadcast_bytes)
    sites = [
        ("a.example", semantic_page, 9),
        ("B.example:80", unlabelled_page, 40),
        ("c.example", semantic_page, 1),
    ]
    pages = [
        (f"https://{host}/{i}", make_page(i), i)
        for host, make_page, count in sites
        for i in range(count)
    ]
    pages += [(f"https://copies.example/{i}", semantic_page(2), 2) for i in range(6)]
    actual = collect_by_id(
        extract_main_text(
            table(
                spark, [(key, *page[:2]) for key, page in enumerate(pages)], PAGE_SCHEMA
            )
        )
    )
    expected = [
        (url, " ".join(make_article(number)), "//c." not in url)
        for url, _, number in pages
    ]
    assert actual == {key: (key, *row) for key, row in enumerate(expected)}
    assert extract_without_template(unlabelled_page(5)) != " ".join(make_article(5))


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = prose(1, 200_000)
    rows = [
        (1, None, None),
        (2, "no host", ""),
        (3, None, "<p>a"),
        (3, None, "<p>b"),
        (None, "//h", "<p>c"),
    ]
    rows += [(4, "//h", "<div>" * 20_000 + long_text)] * 2 + [
        (5, "//h", "<div id=x>tie</div><div id=y>too</div>")
    ]
    pages = with_clashing_columns(table(spark, rows, PAGE_SCHEMA))
    expected = [
        (1, None, ""),
        (2, "no host", ""),
        (3, None, "b"),
        (4, "//h", long_text),
        (5, "//h", "tie"),
    ]
    assert sorted(extract_main_text(pages).drop("has_template").collect()) == expected
    assert extract_main_text(pages.limit(0)).isEmpty()
