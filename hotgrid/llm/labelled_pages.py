"""Labelled pages for training the content model.

The pages are written for this purpose. ``data-content`` marks where content
begins (1) and where it ends again (0); elements inside inherit the mark.
"""

from __future__ import annotations

LONG = "A paragraph of the article that goes on for a while, as paragraphs do, with commas, clauses and a full stop at its end."
SHORT = "Short one."

_HEAD = "<html><head><meta charset='utf-8'><title>Title</title><style>p{}</style><script>var a;</script></head>"
_TEXT = f"<p>{LONG}</p><p>{SHORT}</p><p>{LONG}</p><p>{LONG}</p>"
_MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li><li><a href='/c'>About us</a></li></ul>"
_ARTICLE = f"<h1>Heading</h1><p>{LONG}</p><p>{SHORT}</p>{_TEXT}<h2>Part</h2>{_TEXT}<p>{LONG}<a href='/x'>link</a></p><blockquote><p>{LONG}</p></blockquote>"
_LISTS = f"<h1>List</h1><ul><li>{SHORT}</li><li>{LONG}</li></ul><table><tr><td>{SHORT}</td><td>1</td></tr></table><pre>code</pre>{_TEXT}<figure><figcaption>{SHORT}</figcaption></figure>"
_COMMENTS = f"<div class='comment'>{_TEXT}</div><div class='comment'><p>{SHORT}</p></div>"

LABELLED_PAGES = [
    f"<p data-content=\"1\">{LONG}</p><p data-content=\"1\">{SHORT}</p><p data-content=\"1\">{LONG}</p>",
    f"{_HEAD}<body><div>{_MENU}</div><div data-content=\"1\">{_ARTICLE}</div><div>{SHORT}</div></body></html>",
    f"{_HEAD}<body><nav>{_MENU}</nav><div class='ad'>{LONG}</div><article data-content=\"1\">{_ARTICLE}</article><footer>{LONG}</footer></body></html>",
    f"{_HEAD}<body><header><h1>Site</h1><nav>{_MENU}</nav></header><main data-content=\"1\">{_LISTS}<p>{SHORT}</p></main><aside><h2>More</h2>{_MENU}{_TEXT}</aside><footer>{_TEXT}</footer></body></html>",
    f"{_HEAD}<body><div id='header'>{_MENU}</div><div class='content' data-content=\"1\">{_ARTICLE}<div class='share' data-content=\"0\">{_MENU}</div></div><div id='comments'>{_COMMENTS}</div><div id='footer'>{SHORT}</div></body></html>",
    f"{_HEAD}<body><div class='cookie-notice'>{_TEXT}</div><article data-content=\"1\">{_LISTS}<section><h2>Part</h2><p>{LONG}</p><p>{SHORT}</p></section><aside data-content=\"0\">{_TEXT}</aside></article><section class='comments'>{_COMMENTS}</section></body></html>",
    f"{_HEAD}<body><nav>{_MENU}</nav><article data-content=\"1\"><p>{SHORT}</p><p>{SHORT}</p><form data-content=\"0\"><p>{LONG}</p><input></form><div class='ad' data-content=\"0\">{_TEXT}</div></article><div class='sidebar'>{_MENU}{_TEXT}</div><footer>{SHORT}</footer></body></html>",
    f"{_HEAD}<body><table><tr><td class='menu'>{_MENU}</td><td class='post' data-content=\"1\">{_ARTICLE}</td></tr></table><div class='related'>{_MENU}</div><form><p>{SHORT}</p></form></body></html>",
    f"{_HEAD}<body><div class='wrapper'><div class='banner'>{SHORT}</div><div class='story' data-content=\"1\"><div><p>{LONG}</p></div><div><p>{LONG}</p><p>{SHORT}</p></div></div></div><footer><div>{_MENU}</div><div>{LONG}</div></footer></body></html>",
    # Short articles without a named container
    f"{_HEAD}<body><div>{_MENU}</div><div data-content=\"1\"><p>{LONG}</p><p>{LONG}</p></div><div><a href='/i'>Imprint</a></div></body></html>",
    f"<html><body><div data-content=\"1\"><p>{LONG}</p></div><div data-content=\"1\"><p>{LONG}</p></div></body></html>",
    f"<html><body><div>{_MENU}</div><div data-content=\"1\">{LONG}</div><div data-content=\"1\">{LONG}</div></body></html>",
    f"<html><body><div><div>{_MENU}</div><div data-content=\"1\"><div>{LONG}</div><div>{SHORT}</div><div>{LONG}</div></div></div></body></html>",
    f"{_HEAD}<body><div data-content=\"1\">{LONG}</div><div data-content=\"1\">{LONG}</div><div data-content=\"1\">{LONG}</div></body></html>",
    f"{_HEAD}<body><div data-content=\"1\">{LONG}<br><br>{LONG}</div><div><a href='/i'>Imprint</a></div></body></html>",
    f"{_HEAD}<body><h1 data-content=\"1\">Heading</h1><p data-content=\"1\">{LONG}</p></body></html>",
    f"{_HEAD}<body><nav>{_MENU}</nav><h1 data-content=\"1\">Heading</h1><p data-content=\"1\">{LONG}</p><p data-content=\"1\">{SHORT}</p><footer>{SHORT}</footer></body></html>",
    f"{_HEAD}<body><div><div>{_MENU}</div><div data-content=\"1\"><div><p>{LONG}</p></div></div><div class='footer'><p>{SHORT}</p></div></div></body></html>",
    # Names that speak for both
    f"{_HEAD}<body><div class='post sidebar-left' data-content=\"1\"><h2>Heading</h2><p>{LONG}</p><p>{SHORT}</p></div><div class='comment' id='entry-1'><p>{LONG}</p></div></body></html>",
    f"{_HEAD}<body><div class='content'><div class='sidebar content'>{_MENU}<p>{LONG}</p></div><div class='post' data-content=\"1\"><p>{LONG}</p></div></div></body></html>",
]
