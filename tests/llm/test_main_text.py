"""Tests for main text extraction, using synthetic pages. The malformed HTML is intentional."""

import html
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pingloom.llm.main_text import extract_main_text
from pingloom.llm.markup import split_blocks
from pingloom.llm.queries import page_main_text
from pingloom.llm.words import build_suffix_array
from tests.comparing import assert_same_rows
from tests.llm.corpus import add_conflicting_columns, prose
from tests.made_up import read_table_rows

FUZZ_TAGS = "p div b a h1 h3 li td main article header nav form script span".split()
FUZZ_FRAGMENTS = [
    *(f"<{slash}{tag}>" for slash in ("", "/") for tag in FUZZ_TAGS),
    *("Comments", "long " * 50),
    *(
        "<span itemprop=articleBody>",
        "<b role=main>",
        "<i class=ad>",
        "<!--",
        "<![",
        "<",
        "</",
        "&#",
        "word",
        " ",
    ),
]

# In every layout, the expected main text is the title plus the body. The other text also varies between pages.
LAYOUTS = {
    "form-around-the-page": "<form id=page><div><a href=/>{other}</a></div><div><h1>{title}</h1>{body}</div></form>",
    "named-wrapper": "<div class=content-sidebar-wrap><h1>{title}</h1>{body}<div class=sidebar>{other}</div></div>",
    "two-wrappers": "<form><div class='page sidebar-left'><article><h1>{title}</h1>{body}</article><aside>{other}",
    "named-article": "<article class=comments-open><h1>{title}</h1>{body}</article><div id=comments><article>{other}",
    "wrapped-header": "<form><article><header><h1>{title}</h1>{other}</header>{body}</article></form>",
    "widgets": "<div class=widget><div><h1>{title}</h1>{body}</div></div><div class=widget>{other}</div>",
    "unclosed-menu": "<nav><a href=/>{other}</a><article><h1>{title}</h1>{body}</article>",
    "unclosed-anchor": "<div><a name=top><h1>{title}</h1>{body}</div>",
    "entry-header": "<div><div class=entry-header><h1>{title}</h1>{other}</div><div class=text>{body}</div></div>",
    "deep-header": "<article><header><div><h2>{title}</h2></div>{other}</header>{body}</article>",
    "header-in-main": "<header><h1>Site</h1></header><main><header><h1>{title}</h1></header>{body}</main>",
    "linked-title": "<div><h1><a href=/>{other}</a></h1><h1><a href=/story>{title}</a></h1>{body}</div>",
    "teasers": "<div><h1>{title}</h1>{body}</div><div id=more><article>{other}</article><article>{more}</article>",
    "comments-by-heading": "<div><h1>{title}</h1>{body}</div><div><h3>Comments (2)</h3><p>{other}<p>{more}</div>",
    "nested-comments": "<article><h1>{title}</h1>{body}<article>{other}</article><article>{more}</article></article>",
    "advert-label": "<div><h1>{title}</h1><div>Advertisement</div>{body}</div>",
    "hidden-story": "<div hidden><h1>{other}</h1>{body}{body}</div><div><h2>{title}</h2>{body}</div>",
    "lead-and-body": "<main><h1>{title}</h1><div class=lead>{first}</div><div class=body>{second}</div></main>",
    "unmarked-parts": "<div><h1>{title}</h1><div class=lead>{first}</div></div><div class=rest>{second}</div>",
    "topic-ids": "<article><h2 id=search>{title}</h2><section id=social-impact>{first}</section>"
    "<section id=related-work>{second}</section><ol class=comment-list><li>{other}</ol></article>",
    "unmarked-topic": "<div><h1>{title}</h1><div id=binary-search>{body}</div></div><div id=acme-promo>{other}</div>",
    "coloured-code": "<article>{title}<p><span class=hljs-comment>{first}</span><pre><b class=comment>{second}</b>",
    "hinted-links": "<article>{title}{body}<ul class=acme-related><li><a href=/x>{other}</a></ul></article>",
    "lesser-title-in-form": "<h1>Site</h1><p>Motto</p><form><article><h2>{title}</h2>{body}</article></form>",
    "lesser-title-in-wrapper": "<div class=content-sidebar-wrap><h2>{title}</h2>{body}</div>",
    "lesser-title-in-named-article": "<article class='post comments-open'><h2>{title}</h2>{body}</article>",
    "longer-sidebar": "<div><h1>{title}</h1>{body}</div><div class=sidebar><h1>{other}</h1>{body}{body}</div>",
}


def run_extraction(spark, pages, **options):
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)],
        "page_id bigint, url string, html string",
    )
    return [
        row.text
        for row in sorted(
            extract_main_text(add_conflicting_columns(pages_df), **options).collect()
        )
    ]


@pytest.mark.parametrize("depth", [1, 2, 5, 8, 400])
def test_suffix_array_sorts_and_ranks_by_prefix(depth):
    tokens = np.random.default_rng(1).integers(2, size=300)
    order, ranks = build_suffix_array(tokens, depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in range(300)]
    assert [prefixes[start] for start in order] == sorted(prefixes)
    assert ranks.tolist() == list(map(sorted(set(prefixes)).index, prefixes))


@pytest.mark.parametrize("shard_bytes", [1_500, 1_000_000])
def test_removes_repeated_boilerplate_without_markup_hints(spark, shard_bytes):
    header, footer, teaser, promo, quote = (
        prose(seed, 12) for seed in range(1000, 1005)
    )

    def make_page(*paragraphs):
        return f"<div>{header}</div>{''.join(f'<div>{text}</div>' for text in paragraphs)}<div>{footer} 2024</div>"

    articles = [
        [prose(seed, 30), *[quote] * (seed < 5), prose(100 + seed, 30)]
        for seed in range(20)
    ]
    articles += [articles[10]] * 3
    pages = [
        make_page(article[0], promo, *article[1:], *[teaser] * (i % 5 == 4))
        for i, article in enumerate(articles)
    ]
    site_pages = [(f"http://a.example/{i}", markup) for i, markup in enumerate(pages)]
    texts = run_extraction(
        spark,
        [*site_pages, ("http://b.example/", f"<p>{header}</p><p>own</p>")],
        shard_bytes=shard_bytes,
    )
    assert texts == [*map(" ".join, articles), f"{header} own"]


@pytest.mark.parametrize("shard_bytes", [4_000, 50_000, 1_000_000])
def test_removes_section_level_and_host_level_boilerplate(spark, shard_bytes):
    def make_page(section, page_id):
        blocks = (
            prose(1000 + section, 12),
            *articles[page_id],
            prose(2000 + section, 12),
            prose(3000, 12),
        )
        return f"<body id=p{page_id} class='part{section} n{page_id}'>{''.join(f'<div>{text}</div>' for text in blocks)}"

    # Each section has under 10% of the pages. The last page is alone in its section and shares only the host footer.
    sections = [*range(24)] * 6 + [24]
    articles = [
        [prose(i, 30), prose(500 + i, 30)][: 1 + i % 5 % 2]
        for i in range(len(sections))
    ]
    site_pages = [
        ("http://a.example/", make_page(section, page_id))
        for page_id, section in enumerate(sections)
    ]
    expected_blocks = [
        *articles[:-1],
        [prose(1024, 12), *articles[-1], prose(2024, 12)],
    ]
    assert run_extraction(spark, site_pages, shard_bytes=shard_bytes) == list(
        map(" ".join, expected_blocks)
    )


@pytest.mark.parametrize("copies", [2, 6])
def test_preserves_article_when_section_contains_only_its_duplicates(spark, copies):
    articles = [[prose(i, 30)] for i in range(80)] + [
        [prose(1000, 80), prose(500 + i, 6)] for i in range(copies)
    ]
    pages = [
        f"<div class=kind{len(article)}><p>{'<p>'.join(article)}</div>"
        for article in articles
    ]
    pages += [
        f"<body class=print><p>{'<p>'.join(article)}" for article in articles[80:]
    ]
    texts = run_extraction(spark, [("http://a.example/", page) for page in pages])
    assert all(
        article[0] in text for article, text in zip(articles + articles[80:], texts)
    )


def test_keeps_all_unique_main_content_but_only_one_article(spark):
    def make_page(seed):
        return f"""<form class="page-with-sidebar"><div role=main><div class=a>{prose(1000, 200)}</div>
            <div class=b>{prose(100 + seed, 40)}</div><h1>Story {seed}</h1>
            <div class=c><section><p>{prose(seed, 50)}</section><section id=end><p>The end of {seed}</section></div>
            <div class=d>{"".join(f"<div><p>{prose(200 + seed + offset, 30)}</div>" for offset in (10, 20, 30))}</div>"""

    teaser_page = f"<article>Elsewhere</article><article>{prose(9, 20)}</article><article>Read on</article>"
    texts = run_extraction(
        spark,
        [
            *(("http://a.example/", make_page(seed)) for seed in range(3)),
            ("http://b.example/", teaser_page),
        ],
    )
    trailing_texts = [
        " ".join(prose(200 + seed + offset, 30) for offset in (10, 20, 30))
        for seed in range(3)
    ]
    articles = (
        f"{prose(100 + n, 40)} Story {n} {prose(n, 50)} The end of {n} {trailing_texts[n]}"
        for n in range(3)
    )
    assert texts == [*articles, prose(9, 20)]


def test_extracts_article_despite_misleading_markup(spark):
    pages, expected = [], []
    for name, layout in LAYOUTS.items():
        for seed in range(0, 30, 5):
            title, first, second, other, more = map(
                prose, range(seed, seed + 5), (6, 60, 50, 15, 12)
            )
            fields = {
                "title": title,
                "first": first,
                "second": second,
                "other": other,
                "more": more,
            }
            markup = layout.format(body=f"<p>{first}</p><p>{second}</p>", **fields)
            pages.append((f"http://{name}.example/", markup))
            expected.append(f"{title} {first} {second}")
    assert {
        url
        for (url, _), text, expected_text in zip(
            pages, run_extraction(spark, pages), expected
        )
        if text != expected_text
    } == set()


def test_keeps_articles_about_comments_and_returns_empty_text_without_article(spark):
    cases = {
        "<article><p>Syntax<h2>Comments</h2><p>They start with #</article>": "Syntax Comments They start with #",
        "<form><h1>Brief</h1><p>Very short.</form>": "Brief Very short.",
        "<p>Docs<article><h1>Comments</h1><p>They start with #</article>": "Comments They start with #",
        f"<header><h1>Site</h1><p>Motto</header><article></article><div id=comments>{prose(1, 90)}</div>": "",
    }
    assert run_extraction(
        spark, [(f"http://{i}.example/", page) for i, page in enumerate(cases)]
    ) == list(cases.values())


def test_preserves_near_duplicate_articles_on_small_site(spark):
    original = [prose(seed, 20) for seed in range(5)]
    articles = [original, [*original[:2], prose(9, 20), *original[3:]], [prose(10, 15)]]
    pages = [
        f"<div class=a>{prose(1000, 200)}</div><div class=b><p>{'<p>'.join(article)}</div>"
        for article in articles
    ]
    assert run_extraction(
        spark, [("http://a.example/", page) for page in pages]
    ) == list(map(" ".join, articles))


def test_removes_template_text_but_preserves_duplicate_articles(spark):
    promo, article = prose(1000, 10), prose(1001, 40)
    site_pages = [
        ("http://a.example/", f"<article><p>{prose(seed, 30)}<p>{promo}</article>")
        for seed in range(6)
    ]
    duplicate_pages = [
        ("http://b.example/", f"<article><p>{article}<p>{seed}</article>")
        for seed in range(6)
    ]
    expected = [
        *(prose(seed, 30) for seed in range(6)),
        *(f"{article} {seed}" for seed in range(6)),
    ]
    assert run_extraction(spark, site_pages + duplicate_pages) == expected


def test_strips_markup_and_handles_edge_case_pages(spark):
    boilerplate_page = """<html><head><title>Tab</title><style>p{}</style><script>x = "</p><p>no"</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</ul></nav>
        <div id="cookieNotice">We use cookies</div><p>Outside</p>
        <article class="tag-social"><header><h1>Head&shy;line</h1><p>By someone</header><!-- no -->
        <p>One <b>bo</b>ld&nbsp;&amp;\n  <a href="x">linked</a><span class="ad">Buy</span> &#8364;5<br>Two
        <form><input><button>Send</button></form><aside>Also</aside><p hidden>Secret<p>&lt;Three&gt;
        <section class="comments"><article>First!</article></section></article><footer>© us</footer>"""
    cases = {
        boilerplate_page: "Head\xadline One bold & linked €5 Two <Three>",
        "<div><a href=/>Home</a> <a href=/a>About</a></div><main>Kept</main>Not": "Kept",
        "<ul><li><a href=/>Home</a></ul>plain < text </x> <![odd]> too": "plain < text too",
        "<div>" * 5_000 + "deep": "deep",
        f"<p>{prose(1, 100_000)}": prose(1, 100_000),
        f"&#{'9' * 5_000}; &#xD800;": "\ufffd \ufffd",
        "<nav>Only a menu</nav>": "",
        "": "",
        None: "",
    }
    urls = [None, "no host", *(f"http://{i}.example/" for i in range(len(cases)))]
    assert run_extraction(spark, list(zip(urls, cases))) == list(cases.values())
    assert run_extraction(spark, []) == []


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=30).map("".join))
def test_block_index_is_within_its_scope_for_fuzzed_html(markup):
    assert all(
        block.scope_start <= i < block.scope_end
        for i, block in enumerate(split_blocks(markup))
    )


def test_preserves_duplicate_rows_and_null_ids(spark, no_broadcast):
    pages_df = spark.createDataFrame(
        [(None, None, "<p>same")] * 2, "page_id bigint, url string, html string"
    )
    assert extract_main_text(pages_df).collect() == [(None, None, "same", 0)] * 2


def test_query_returns_full_text_of_every_article(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        page_main_text(spark, sample_dir).drop("repeated_blocks").collect(), expected
    )


def test_removes_blocks_with_boilerplate_class_hint_only_when_repeated(spark):
    def make_page(seed, newsletter_text):
        return f"<article><p>{prose(seed, 40)}<div class=acme-newsletter>{newsletter_text}</div></article>"

    pages = [
        make_page(seed, prose(1000 if seed < 3 else 100 + seed, 12))
        for seed in [*range(10), 9]
    ]
    expected = [
        prose(seed, 40) + f" {prose(100 + seed, 12)}" * (seed >= 3)
        for seed in [*range(10), 9]
    ]
    assert (
        run_extraction(spark, [("http://a.example/", markup) for markup in pages])
        == expected
    )


def brute_force_unique_runs(pages):
    """For paragraph-only pages, yield the text from the first to the last unique paragraph, excluding template text."""
    page_tokens = [
        " ".join(f"<p> {text} </p>" for text in page).split()[:-1] for page in pages
    ]
    page_windows = [
        [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
        for tokens in page_tokens
    ]
    doc_frequency = Counter(
        window for windows in page_windows for window in set(windows)
    )

    def flag_repeated_paragraphs(tokens, windows, min_pages):
        repeated_positions = {
            i + n
            for i, window in enumerate(windows)
            if doc_frequency[window] >= min_pages
            for n in range(8)
        }
        starts = [i + 1 for i, token in enumerate(tokens) if token == "<p>"]
        spans = map(range, starts, [*(start - 2 for start in starts[1:]), len(tokens)])
        return [
            len(repeated_positions.intersection(span)) >= 0.8 * len(span)
            for span in spans
        ]

    for page, tokens, windows in zip(pages, page_tokens, page_windows):
        unique_indices = [
            i
            for i, is_repeated in enumerate(
                flag_repeated_paragraphs(tokens, windows, max(2, len(pages) / 10))
            )
            if not is_repeated
        ]
        is_template = flag_repeated_paragraphs(
            tokens, windows, max(5, 0.8 * len(pages))
        )
        yield " ".join(
            page[i]
            for i in range(unique_indices[0], unique_indices[-1] + 1)
            if not is_template[i]
        )


def test_boilerplate_removal_matches_brute_force_reference_on_random_hosts(spark):
    rng = random.Random(6)
    all_pages = []
    expected = []
    for host, n_pages in enumerate([1, 3, 8, 21, 47]):
        block_probabilities = {
            prose(rng.random(), rng.randint(3, 20)): rng.choice([0.05, 0.2, 0.9, 1])
            for _ in range(9)
        }
        pages = []
        for _ in range(n_pages):
            page = [
                text
                for text, probability in block_probabilities.items()
                if rng.random() < probability
            ]
            page = [
                f"{text} {prose(rng.random(), 2)}" if rng.random() < 0.2 else text
                for text in page
            ]
            for _ in range(2):
                page.insert(rng.randint(0, len(page)), prose(rng.random(), 100))
            pages.append(page)
        all_pages += [
            (f"http://{host}.example/", "".join(f"<p>{text}</p>" for text in page))
            for page in pages
        ]
        expected += brute_force_unique_runs(pages)
    assert run_extraction(spark, all_pages, shard_bytes=9_000) == expected
