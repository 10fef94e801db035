from touchline.llm.main_text import content_side, extract_main_text, main_text

# An invented page with the usual parts around an article.
PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p {}</style><script>var x = "<p>no</p>";</script></head>
<body><header class="site-header"><a href="/">Home</a></header><nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>
<div class="cookie-notice"><p>We use cookies to make this site work for you, as most sites do.</p></div>
<article><h1>Caf&eacute; &amp; bar</h1><p>The old caf&#233; on the
   corner has opened its doors again after <b>three</b> years of work.</p><p>Yes.</p>
<div class="ad-box"><p>Buy now! The best offers of the year are waiting for you here.</p></div>
<ul><li>First point of the list, in full.</li><li>Second point of the list, in full.</li></ul></article>
<aside><p>Related: ten more places that you should visit this summer with friends.</p></aside>
<div id="comments"><p>I liked this place very much when I went there last year with my family.</p></div>
<footer><p>Copyright by the publisher. All rights reserved in every country.</p></footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE).split("\n\n") == [
        "Café & bar",
        "The old café on the corner has opened its doors again after three years of work.",
        "Yes.",
        "First point of the list, in full.",
        "Second point of the list, in full.",
    ]


def test_hints_around_the_content_do_not_count():
    article = main_text(PAGE)
    for old, new in [
        ("<article>", '<article class="post category-social">'),
        ("<article>", '<article class="post social">'),
        ("<body>", '<body><div class="has-sidebar">'),
        ("<body>", '<body><div id="sidebar-layout">'),
        ("<body>", '<body><form id="page">'),
        ("<body>", '<body><form class="login"><div class="widget">'),
    ]:
        assert main_text(PAGE.replace(old, new)) == article, new
    plain = PAGE.replace("<article>", '<div class="social">').replace("</article>", "</div>")
    assert main_text(plain) == article


def test_long_comments_and_lone_notices_stay_out():
    # Invented comments, together far longer than the article.
    comments = "".join(f'<article class="comment-body"><p>{n} I went there as well and I liked it very much. </p></article>' for n in range(40))
    assert main_text(PAGE.replace('<div id="comments">', '<div id="comments">' + comments)) == main_text(PAGE)
    assert main_text('<body><main><div class="cookie-notice"><p>We use cookies to make this site work for you.</p></div></main>') == ""


def test_lists_and_tables_of_any_length_stay():
    links = [f"Part {n}" for n in range(60)]
    cells = [f"{n} kg" for n in range(60)]
    for count in (1, 9, 10, 60):
        items = "".join(f'<li><a href="/{n}">{link}</a></li>' for n, link in enumerate(links[:count]))
        page = PAGE.replace("<p>Yes.</p>", f"<p>Yes.</p><ul>{items}</ul>")
        assert main_text(page).split("\n\n") == [*main_text(PAGE).split("\n\n")[:3], *links[:count], *main_text(PAGE).split("\n\n")[3:]]
        rows = "".join(f"<tr><td>{a}</td><td>{b}</td></tr>" for a, b in zip(cells[:count], links))
        table = f"<body><nav><a>Home</a></nav><div><p>The parts are as heavy as this table says.</p><table>{rows}</table></div></body>"
        assert main_text(table).split("\n\n")[1:] == [x for pair in zip(cells[:count], links) for x in pair]


def test_boilerplate_does_not_take_its_neighbours_along():
    short = "<p>The shop is closed today.</p>{}<p>It opens again on Monday.</p>"
    for between in ("<form><p>Your e-mail</p></form>", '<div class="ad">Buy now!</div>', "<aside>More</aside>"):
        for frame in ("<body>{}</body>", "<body><div>{}</div></body>", "<body><article>{}</article></body>"):
            assert main_text(frame.format(short.format(between))) == "The shop is closed today.\n\nIt opens again on Monday.", (between, frame)


def test_comments_under_any_name_stay_out():
    # Invented comments, under names that say nothing about them.
    comment = '<div class="x{}"><span>Anna, 3 May</span><p>I was there as well, and I liked it very much indeed.</p></div>'
    for name in ("discussion", "responses", "zone-7"):
        block = f'<div class="{name}">' + "".join(comment.format("") for _ in range(5)) + "</div>"
        assert main_text(PAGE.replace('<div id="comments">', block + '<div id="comments">')) == main_text(PAGE)
        text = "<h1>A walk</h1>" + "<p>We went along the river until the old mill came into view, and rested.</p>" * 4
        assert main_text(f"<body><div>{text}</div>{block.replace('<span>', '<p>').replace('</span>', '</p>')}</body>") == main_text(f"<body><div>{text}</div></body>")


def test_cut_is_the_cheapest():
    from itertools import product

    points, strong = [9, -3, 2, -8, 1, 4], {(0, 1): 5, (1, 2): 2, (2, 3): 4, (3, 4): 1, (4, 5): 6, (1, 4): 3}

    def cost(side) -> int:
        terminal = sum(abs(p) for p, s in zip(points, side, strict=True) if s != (p > 0))
        return terminal + sum(c for (a, b), c in strong.items() if side[a] != side[b])

    links: list[dict[int, int]] = [{} for _ in points]
    for (a, b), c in strong.items():
        links[a][b] = links[b][a] = c
    assert cost(content_side(points, links)) == min(cost(side) for side in product([False, True], repeat=len(points)))


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "<p>A sentence that lies very deep in the page, but is still there.</p>"
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<<>&#; <p"), (4, "u", deep), (5, "u", "<p>" + "long words here. " * 50_000), (5, "u", PAGE)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {(r["page_id"], len(r["text"]) > 10_000): r["text"] for r in found}
    assert len(found) == 6 and texts[1, False] == texts[2, False] == ""
    assert texts[4, False].startswith("A sentence")
    assert len(texts[5, True]) == 17 * 50_000 - 1
