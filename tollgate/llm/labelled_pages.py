"""Small labelled pages from which the main-text classifier learns.

The pages are made up for this purpose.  Elements marked ``data-main`` hold the
main text; every other block is a page's furniture.
"""

from __future__ import annotations

_WORDS = "the river rises in the hills and runs past the old mill before it reaches the sea"


def _text(words: int) -> str:
    return " ".join((_WORDS.split() * (words // 17 + 1))[:words])


def _links(count: int, words: int = 1) -> str:
    return "".join(f'<li><a href="/{i}">{_text(words)}</a></li>' for i in range(count))


def _paragraphs(*sizes: int) -> str:
    return "".join(f"<p data-main>{_text(n)}</p>" for n in sizes)


PAGES = [
    # A news article with landmarks, one-word paragraphs and an advert that reads like text.
    f"<nav><ul>{_links(6)}</ul></nav><div class=ad>{_text(14)}</div><article><h1 data-main>{_text(9)}</h1>"
    f"{_paragraphs(40, 1, 120, 3, 60)}</article><footer>{_text(12)}</footer>",
    f"<header><h2>{_text(3)}</h2><p>{_text(16)}</p></header><div class=ad>{_text(40)}</div><article><h1 data-main>{_text(2)}</h1>"
    f"{_paragraphs(1, 2)}</article><footer><p>{_text(30)}</p></footer>",
    # An article with furniture inside it.
    f"<main><article><h1 data-main>{_text(6)}</h1>{_paragraphs(30, 50)}<aside><p>{_text(25)}</p></aside>{_paragraphs(8)}"
    f"<div class=related-posts><p><a href=/a>{_text(9)}</a></p></div><form><p>{_text(11)}</p></form></article>"
    f"<section id=comments><h3>{_text(2)}</h3><p>{_text(35)}</p><p>{_text(6)}</p></section></main><div><p>{_text(20)}</p></div>",
    # Pages without landmarks.
    f"<div class=menu>{_links(5)}</div><div class=content><h1 data-main>{_text(7)}</h1>{_paragraphs(45, 5, 80, 20)}</div>"
    f"<div class=sidebar><p>{_text(18)}</p>{_links(4, 3)}</div><div class=cookie-notice><p>{_text(22)}</p></div><div>{_links(5, 2)}</div>",
    f"<table><tr><td><a href=/1>{_text(2)}</a> <a href=/2>{_text(2)}</a> <a href=/3>{_text(1)}</a></td></tr></table>"
    f"{_paragraphs(33, 12, 2, 64)}<p><a href=/n>{_text(2)}</a> <a href=/p>{_text(2)}</a></p>",
    f"<div data-main>{_text(5)}</div>",
    f"{_paragraphs(1)}",
    f"<h1 data-main>{_text(3)}</h1>{_paragraphs(2, 7)}",
    # A list and a table with links inside the text.
    f"<ul>{_links(8, 2)}</ul><article><p data-main>{_text(10)} <a href=/x>{_text(4)}</a> {_text(15)}</p>"
    f"<ul><li data-main>{_text(6)}</li><li data-main><a href=/y>{_text(3)}</a></li></ul>{_paragraphs(25)}</article>",
    # Bylines and whole paragraphs that are links are as much part of an article as its headline.
    f"<ul>{_links(5)}</ul><article><h1 data-main>{_text(2)}</h1><p data-main><a href=/a>{_text(2)}</a></p>{_paragraphs(70, 30)}"
    f"<p data-main><a href=/b>{_text(11)}</a></p><h2 data-main>{_text(1)}</h2><p data-main><a href=/c>{_text(1)}</a></p>{_paragraphs(45)}</article>",
    f"<main><h1 data-main><a href=/a>{_text(5)}</a></h1><p data-main><a href=/b>{_text(30)}</a></p><p data-main><a href=/c>{_text(3)}</a></p></main>",
    f"<div>{_text(2)}</div><div><a href=/>{_text(2)}</a></div><h1 data-main>{_text(2)}</h1><p><a href=/a>{_text(2)}</a></p>{_paragraphs(90, 60)}",
    # Layout wrappers named after what stands beside the text.
    f"<div class='content with-sidebar'><h1 data-main>{_text(6)}</h1>{_paragraphs(60, 4, 90)}<div class=sidebar><p>{_text(30)}</p></div></div>",
    # Teasers in articles beside a text that is in none.
    f"<div><h1 data-main>{_text(8)}</h1>{_paragraphs(70, 3, 110, 45)}</div><article><h3>{_text(5)}</h3><p>{_text(18)}</p></article>"
    f"<article><h3>{_text(4)}</h3><p>{_text(26)}</p></article>",
    # Furniture without any mark: short blocks among links and other short blocks.
    f"<div>{_text(3)}</div><div><a href=/>{_text(2)}</a></div><div>{_text(4)}</div><div><a href=/b>{_text(3)}</a></div>"
    f"<div><h1 data-main>{_text(6)}</h1>{_paragraphs(50, 3, 75, 6, 40)}</div>"
    f"<div><a href=/c>{_text(4)}</a></div><div>{_text(5)}</div><div><a href=/d>{_text(2)}</a></div><div>{_text(7)}</div><div><a href=/e>{_text(2)}</a></div>",
    # One paragraph between links.
    f"<ul>{_links(4, 2)}</ul><p data-main>{_text(80)}</p><ul>{_links(5, 2)}</ul>",
    f"<div><a href=/>{_text(2)}</a></div><p data-main>{_text(25)}</p><div><a href=/f>{_text(3)}</a></div>",
]
