"""Labelled page layouts made from ordinary sentences, to train the block labeller."""

from __future__ import annotations

import random
from collections.abc import Callable

#: Elements that hold an article on real pages.
HOLDERS = ['<article>', '<article class="post">', '<main>', '<div class="content">', '<div id="content">',
           '<div class="article-body">', '<div class="post-content">', '<div class="entry-content">',
           '<section class="story">', '<div class="main text">', '<div role="main">', '<div class="page">']
#: Elements that hold what stands around an article.
FURNITURE = ['<nav>', '<nav class="menu">', '<header>', '<header class="site-header">', '<footer>', '<footer class="site-footer">',
             '<aside>', '<aside class="sidebar">', '<div class="sidebar">', '<div id="sidebar">', '<div class="ad">',
             '<div class="ads">', '<div class="advert">', '<div class="advertisement">', '<div class="banner">',
             '<div class="sponsored">', '<div class="promo">', '<div class="cookie-notice">', '<div class="cookie consent">',
             '<div class="notice">', '<div class="alert">', '<div class="popup modal">', '<div class="newsletter signup">',
             '<div class="subscribe">', '<div class="related">', '<div class="recommended">', '<div class="share social">',
             '<div class="breadcrumb">', '<div class="pagination">', '<div class="menu">', '<div class="navigation">',
             '<ul class="nav">', '<div class="footer">', '<div id="footer">', '<div class="header">', '<div id="header">',
             '<div class="comments">', '<section class="comments">', '<div id="comments">', '<div class="comment">',
             '<div class="reply">', '<div class="discussion">', '<ol class="comment-list">', '<div class="widget">',
             '<div class="copyright">', '<div class="legal">', '<div class="login">', '<form>', '<form class="search">',
             '<form id="contact">', '<div role="navigation">', '<div role="banner">', '<div role="contentinfo">',
             '<div role="complementary">', '<div class="tags">', '<div class="author-box">']


def _closing(opening: str) -> str:
    return f"</{opening[1:-1].split()[0]}>"


def _furniture(rng: random.Random, sentence: Callable[[], str]) -> str:
    opening = rng.choice(FURNITURE)
    kind = rng.random()
    short = lambda: " ".join(sentence().split()[:rng.randint(1, 4)])
    if "form" in opening:
        body = "".join(f"<label>{short()}</label><input>" for _ in range(rng.randint(1, 3))) + f"<button>{short()}</button>"
    elif kind < 0.35:
        body = "<ul>" + "".join(f'<li><a href="/x">{short()}</a></li>' for _ in range(rng.randint(2, 7))) + "</ul>"
    elif kind < 0.7:
        body = "".join(f"<p>{sentence()}</p>" for _ in range(rng.randint(1, 4)))
    elif kind < 0.8:
        body = f"<h3>{short()}</h3><div><p>{sentence()}</p></div>"
    else:
        body = rng.choice(["", "&copy; example.com &middot; "]) + sentence()
    return opening + body + _closing(opening)


def _article_part(rng: random.Random, full: Callable[[], str]) -> str:
    brief = rng.random() < 0.25
    sentence = (lambda: " ".join(full().split()[:rng.randint(1, 5)])) if brief else full
    text = " ".join(sentence() for _ in range(rng.choice([1, 1, 2, 4, 8])))
    kind = rng.random()
    if kind < 0.68:
        return rng.choice(["<p>", "<p>", "<p><b>", '<p class="text">', "<div>"]) + text + rng.choice(["", "<br>"]) + "</p>"
    if kind < 0.78:
        return f"<h2>{sentence()}</h2>"
    if kind < 0.88:
        return "<ul>" + "".join(f"<li>{sentence()}</li>" for _ in range(rng.randint(2, 5))) + "</ul>"
    if kind < 0.92:
        return f"<blockquote>{text}</blockquote>"
    if kind < 0.96:
        return f"<table><tr><th>{sentence()}</th><td>{sentence()}</td></tr></table>"
    return f'<p>{text} <a href="/y">{sentence()}</a></p>'


def made_page(rng: random.Random, sentence: Callable[[], str]) -> list[tuple[str, bool]]:
    """Parts of a page in order, each with whether it belongs to the article.

    Tags that hold several parts stand in parts of their own, so the joined
    parts are one page and the labels follow its blocks.
    """
    parts: list[tuple[str, bool]] = [("<html><body>", False)]
    wrapped = rng.random() < 0.4
    if wrapped:
        parts.append((rng.choice(['<div class="wrapper">', '<div id="page">', '<div class="container">']), False))
    parts += [(_furniture(rng, sentence), False) for _ in range(rng.randint(0, 4))]
    opening = rng.choice(HOLDERS)
    parts += [(opening, False), (f"<h1>{sentence()}</h1>", True)]
    for _ in range(rng.randint(1, 14)):
        parts.append((_article_part(rng, sentence), True))
        if rng.random() < 0.07:
            parts.append((_furniture(rng, sentence), False))
    if rng.random() < 0.25:
        parts.append((_furniture(rng, sentence), False))
    parts.append((_closing(opening), False))
    parts += [(_furniture(rng, sentence), False) for _ in range(rng.randint(0, 4))]
    return [*parts, ("</div>" * wrapped + "</body></html>", False)]
