"""Made-up page layouts with known main text, to train the extraction model on.

Words of main text hold the letter m and all others do not, so every element
of a layout can be labelled. The model sees lengths and markup, never letters.
"""

from __future__ import annotations

from random import Random

MARK = "m"
SIDE_PARTS = {
    "nav": ("<nav>", '<div class="menu">', '<div id="navigation">', '<ul class="nav">', '<div role="navigation">'),
    "header": ("<header>", '<div class="header">', '<div id="topbar">', '<div class="site-header">'),
    "footer": ("<footer>", '<div class="footer">', '<div id="site-footer">', '<div class="copyright">'),
    "sidebar": ("<aside>", '<div class="sidebar">', '<div class="widget">', '<section class="related">'),
    "notice": ('<div class="cookie-notice">', '<div class="alert">', '<div id="consent">', '<p class="notice">'),
    "advert": ('<div class="ad">', '<div class="advert">', '<div class="sponsored">', '<p class="promo">', '<div class="banner">'),
    "form": ("<form>", '<form class="search">', '<div class="newsletter">', '<div class="subscribe">'),
    "comments": ('<div class="comments">', '<section id="comments">', '<div class="replies">', '<ol class="comment-list">'),
    "share": ('<div class="share">', '<div class="social">', '<ul class="tags">'),
}
MAIN_PARTS = (
    "<article>", "<article>", "<main>", '<div class="content">', '<div class="post">', '<div class="entry-content">',
    '<div id="article-body">', '<div class="story">', '<section class="text">', "<div>",
)


def layout(random: Random) -> str:
    """One page: parts around the main text, and sometimes within it."""
    before = random.sample(["nav", "header", "notice", "advert", "sidebar", "form"], random.randint(0, 4))
    after = random.sample(["footer", "comments", "sidebar", "advert", "share", "form", "nav"], random.randint(0, 4))
    inner = _main(random)
    for _ in range(random.choice((0, 0, 1, 2))):
        inner = _wrap(random.choice(('<div id="page">', '<div class="container">', '<div class="row">', "<div>")), inner)
    parts = [_side(random, kind) for kind in before] + [inner] + [_side(random, kind) for kind in after]
    if random.random() < 0.2:  # a few words outside all parts
        parts.insert(random.randint(0, len(parts)), _sentences(random, random.randint(1, 8), ""))
    if random.random() < 0.1:  # a page of text alone
        text = _sentences(random, random.randint(3, 200), MARK)
        return random.choice((text, f"<html><body>{text}</body></html>"))
    return "<html><body>" + "".join(parts) + random.choice(("</body></html>", ""))


def _wrap(start: str, inner: str) -> str:
    return f"{start}{inner}</{start[1:].split()[0].strip('>')}>"


def _sentences(random: Random, words: int, mark: str) -> str:
    text = [mark + "".join(random.choices("aeinorst", k=random.randint(1, 9))) for _ in range(words)]
    return " ".join(w + random.choice(("", "", "", "", "", ",", ".")) for w in text) + "."


def _side(random: Random, kind: str) -> str:
    start = random.choice(SIDE_PARTS[kind])
    if start.startswith("<p"):
        return _wrap(start, _sentences(random, random.randint(2, 40), ""))
    if kind in ("nav", "share") or random.random() < 0.25:
        links = "".join(f'<li><a href="/">{_sentences(random, random.randint(1, 3), "")}</a></li>' for _ in range(random.randint(2, 9)))
        inner = f"<ul>{links}</ul>"
    elif kind == "comments":
        inner = "".join(
            _wrap(random.choice(('<div class="comment">', "<div>", "<li>")), f"<p>{_sentences(random, random.randint(3, 70), '')}</p>")
            for _ in range(random.randint(1, 8))
        )
    else:
        inner = _sentences(random, random.randint(2, 40), "")
        inner = random.choice((inner, f"<p>{inner}</p>"))
    return _wrap(start, inner)


def _main(random: Random) -> str:
    parts = [f"<h1>{_sentences(random, random.randint(1, 12), MARK)}</h1>"] * (random.random() < 0.85)
    for _ in range(random.choice((1, 1, 2, 3, 5, 8, 14))):
        text = _sentences(random, random.choice((1, 3, 8, 20, 60, 120)), MARK)
        start = random.choice(("<p>",) * 12 + ("<blockquote>", "<h2>", "<pre>", "<p><b>", "<div>"))
        parts.append(start + text + ("" if start == "<p><b>" else f"</{start[1:-1]}>"))
        if random.random() < 0.08:
            items = "".join(f"<li>{_sentences(random, random.randint(1, 20), MARK)}</li>" for _ in range(random.randint(2, 6)))
            parts.append(f"<ul>{items}</ul>")
        if random.random() < 0.06:
            parts.append(_side(random, random.choice(("advert", "share", "sidebar", "notice", "form"))))
    return _wrap(random.choice(MAIN_PARTS), "".join(parts))
