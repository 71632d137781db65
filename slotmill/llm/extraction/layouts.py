"""Synthetic training data for when no labelled pages are available: filler text in common site layouts.

The model does not use an article's words, so filler works as well as real prose. These pages teach it how reliable
tags, class names, links and position are when any of them may be missing. Hand-labelled pages from your own sites
can be added with a union.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from slotmill.functions.shipping import pickle_module_by_value
from slotmill.llm.extraction.dom import HINT_WORDS

pickle_module_by_value(__name__)

_SEMANTIC_TAGS = {
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "header": "header",
    "article": "article",
}


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` rows of ``(html, main_text)``. The output is deterministic for a given seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [
                _SyntheticSite(f"{seed}/{page_id}").page()
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch([*zip(*pages)], ["html", "main_text"])

    return spark.range(num_pages).mapInArrow(
        generate_batches, "html string, main_text string"
    )


def _table(rows: list[list[str]]) -> str:
    return (
        "<table>"
        + "".join("<tr>" + "".join(f"<td>{cell}</td>" for cell in row) for row in rows)
        + "</table>"
    )


class _SyntheticSite(random.Random):
    """A page generator with randomly chosen markup conventions. ``content`` accumulates the article's text blocks."""

    def __init__(self, seed: str):
        super().__init__(seed)
        self.uses_tags, self.uses_names = self.chance(0.45), self.chance(0.7)
        self.uses_table, self.is_terse = self.chance(0.12), self.chance(0.1)
        self.content: list[str] = []

    def page(self) -> tuple[str, str]:
        if self.chance(0.04):
            bare_article = self.kept("h1", 8) + "".join(
                self.kept("p", 50) for _ in range(self.randint(1, 5))
            )
            return self.some(0.3, self.menu) + bare_article, "\n".join(self.content)
        main_column = self.article()
        if not self.uses_table and self.chance(0.5):
            inner = (
                self.some(0.15, self.menu, self.advert)
                + main_column
                + self.some(0.3, self.social, self.comments)
            )
            main_column = self.box(
                "content", inner, "main" if self.uses_tags else "div"
            )
        columns = [
            self.some(0.3, self.sidebar),
            main_column,
            self.some(0.4, self.sidebar),
        ]
        top = self.some(0.5, self.header, self.menu, self.advert) + self.some(
            0.25, self.notice
        )
        bottom = self.some(0.35, self.comments) + self.some(
            0.2, self.social, self.advert, self.form, self.notice
        )
        bottom += self.some(0.85, self.footer)
        if self.uses_table:
            body = (
                _table([[top], columns, [bottom]])
                if self.chance(0.6)
                else top + _table([columns]) + bottom
            )
        else:
            # A class such as "sidebar-right" on the wrapper around all columns does not describe its content.
            wrapper = (
                self.box("sidebar", "".join(columns), "div")
                if self.chance(0.04)
                else "".join(columns)
            )
            body = self.wrapped(top + self.wrapped(wrapper) + bottom)
        body = f"<form><input>{body}</form>" if self.chance(0.03) else body
        return f"<html><body>{body}</body></html>", "\n".join(self.content)

    def article(self) -> str:
        title = (
            self.kept(self.choice(("h1",) * 9 + ("h2",)), 8) if self.chance(0.9) else ""
        )
        if title and self.chance(0.15):
            title = self.box(
                "header", title + (self.kept("p", 6) if self.chance(0.4) else "")
            )
        paragraph_tag = self.choice(("p",) * 8 + ("div", "br"))
        body = ""
        for _ in range(self.choice((1, 1, 1, 1, 2, 3))):
            passages = "".join(
                self.passage(paragraph_tag)
                for _ in range(self.choice((1, 1, 2, 3, 5, 9)))
            )
            hint = self.choice(("", "", "content", "article", "either"))
            tag = self.choice(("div", "section"))
            body += self.box(hint, passages, tag) if self.chance(0.15) else passages
        body = (
            self.box(self.choice(("article", "content", "either")), body, "div")
            if self.chance(0.25)
            else body
        )
        if self.uses_names and self.chance(0.08):
            body += self.box(
                "either",
                "".join(
                    self.kept(paragraph_tag, 50) for _ in range(self.randint(1, 3))
                ),
                "div",
            )
        if self.uses_names:
            body += self.some(0.12, self.social, self.comments, self.footer)
        if self.uses_names and self.chance(0.04):
            continuation = self.advert() + self.box(
                "content", self.passage(paragraph_tag), "div"
            )
            return self.box("", self.box("content", title + body, "div") + continuation)
        if self.chance(
            0.6 if self.uses_table else 0.1 * (self.uses_tags or self.uses_names)
        ):
            return title + body
        return (
            title + self.box("article", body)
            if self.chance(0.05)
            else self.box("article", title + body)
        )

    def passage(self, tag: str) -> str:
        if self.chance(0.22):
            return self.choice(
                (self.heading, self.items, self.quotation, self.table, self.figure)
            )()
        inserts = [self.form, self.hidden]
        inserts += [self.sidebar, self.menu] * (self.uses_tags or self.uses_names)
        inserts += [
            self.advert,
            self.advert,
            self.social,
            self.notice,
            self.inline_advert,
        ] * self.uses_names
        return self.kept(tag, self.choice((3, 20, 50, 90))) + (
            self.choice(inserts)() if self.chance(0.15) else ""
        )

    def heading(self) -> str:
        return self.kept(self.choice(("h2", "h3")), 5)

    def items(self) -> str:
        return (
            f"<ul>{''.join(self.kept('li', 9) for _ in range(self.randint(2, 5)))}</ul>"
        )

    def quotation(self) -> str:
        if self.chance(0.4):
            return f"<blockquote>{self.kept('p', 25)}</blockquote>"
        return self.kept(self.choice(("blockquote", "pre")), 25)

    def table(self) -> str:
        return _table([[self.kept("br", 2), self.kept("br", 4)] for _ in range(2)])

    def figure(self) -> str:
        return f"<figure><img>{self.kept('figcaption', 8)}</figure>"

    def kept(self, tag: str, avg_words: int) -> str:
        """Generate an article block and add its text to the label. Some blocks include links or boilerplate cues."""
        text = self.filler(min(avg_words, 3) if self.is_terse else avg_words) + (
            " ©" if self.chance(0.02) else ""
        )
        self.content.append(text)
        if self.chance(0.15):
            link_end = (
                len(text) if self.chance(0.15) else self.randint(0, min(40, len(text)))
            )
            text = f'<a href="/">{text[:link_end]}</a>{text[link_end:]}'
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def header(self) -> str:
        site_name = self.choice((self.link(), self.filler(3)))
        site_name = self.choice(
            (f"<h1>{site_name}</h1>", f"<div>{site_name}</div>", site_name)
        )
        return self.box(
            "header", site_name + self.some(0.35, self.prose, self.menu, self.form)
        )

    def menu(self) -> str:
        return self.box("menu", self.links(2))

    def sidebar(self) -> str:
        def teaser() -> str:
            return self.box("article", f"<h3>{self.link(6)}</h3>{self.prose()}")

        def widget() -> str:
            caption = self.choice(("", self.caption("About us", "Most read")))
            return self.wrapped(
                caption
                + self.choice(
                    (self.links, self.links, self.prose, self.prose, teaser)
                )()
            )

        return self.box("sidebar", "".join(widget() for _ in range(self.randint(1, 2))))

    def footer(self) -> str:
        line = self.choice(("© ", "© ", "Powered by ", "")) + self.filler(
            self.choice((5, 15, 40))
        )
        inner = self.some(0.25, self.links, self.prose) + self.choice(
            (line, f"<p>{line}</p>")
        )
        return self.box(
            "either" if "©" in line and self.chance(0.15) else "footer", inner
        )

    def advert(self) -> str:
        ad_body = self.choice(
            (self.filler(12), self.filler(30), self.prose(), self.link(8))
        )
        return self.box(
            "advert", self.choice(("", "", "", "<p>Advertisement</p>")) + ad_body
        )

    def inline_advert(self) -> str:
        tag = self.choice(("p", "span"))
        class_name = self.name(self.choice(("advert", "social", "notice", "signup")))
        return f'<br><{tag} class="{class_name}">{self.filler(12)}</{tag}><br>'

    def notice(self) -> str:
        if self.chance(0.2):
            return self.box(
                "either",
                f"<p>{self.filler(10)}</p>"
                + self.choice((self.link(), "<button>Join</button>")),
            )
        line = self.choice(("We use cookies. ", "")) + self.filler(20)
        return self.box(
            "notice",
            self.choice((line, f"<p>{line}</p>"))
            + self.choice(("", "<button>Accept</button>")),
        )

    def form(self) -> str:
        fields = f"{self.some(0.5, self.prose)}<label>{self.filler(2)}</label><input><button>{self.filler(1)}</button>"
        return self.choice(
            (
                f"<form>{fields}</form>",
                self.box("signup", fields, self.choice(("form", "div"))),
            )
        )

    def hidden(self) -> str:
        tag = self.choice(("p", "div"))
        return f"<{tag} hidden>{self.filler(20)}</{tag}>"

    def social(self) -> str:
        return self.box(
            "social",
            self.choice(("", self.caption("Related", "Share this"))) + self.links(),
        )

    def comments(self) -> str:
        tag = self.choice(("div", "div", "li", "article", ""))
        has_author = self.chance(0.6)
        can_reply = self.chance(0.3)

        def comment() -> str:
            author = (
                f"<div>{self.choice((self.link(), self.filler(3)))}</div>" * has_author
            )
            body = author + self.prose() + '<a href="/">Reply</a>' * can_reply
            return (
                self.box(self.choice(("comments", "", "article")), body, tag)
                if tag
                else body
            )

        thread = "".join(comment() for _ in range(self.choice((1, 1, 2, 3, 8))))
        caption = self.caption("Comments", "3 responses") if self.chance(0.7) else ""
        return self.box(
            "comments", caption + (f"<ol>{thread}</ol>" if tag == "li" else thread)
        )

    def box(self, hint: str, inner: str, tag: str = "") -> str:
        """Wrap ``inner`` in an element whose semantic tag or class name reflects ``hint``, if the site uses them."""
        semantic_tag = self.uses_tags and not tag and _SEMANTIC_TAGS.get(hint)
        tag = semantic_tag or tag or self.choice(("div", "div", "div", "section"))
        has_class = hint and self.uses_names and not (semantic_tag and self.chance(0.7))
        return f'<{tag} class="{self.name(hint) if has_class else ""}">{inner}</{tag}>'

    def wrapped(self, inner: str) -> str:
        while self.chance(0.3):
            inner = self.box(self.choice(("", "", "", "content")), inner)
        return inner

    def links(self, avg_words: int = 5) -> str:
        links = [self.link(avg_words) for _ in range(self.randint(1, 4))]
        return (
            f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
            if self.chance(0.6)
            else " | ".join(links)
        )

    def link(self, avg_words: int = 2) -> str:
        return f'<a href="/">{self.filler(avg_words)}</a>'

    def caption(self, *common_captions: str) -> str:
        return f"<h3>{self.choice((*common_captions, self.filler(2)))}</h3>"

    def prose(self) -> str:
        return f"<p>{self.filler(self.choice((10, 25, 70)))}</p>"

    def filler(self, avg_words: int) -> str:
        lengths = self.choices(range(2, 10), k=self.randint(1, 2 * avg_words - 1))
        return " ".join(
            "".join(self.choices(string.ascii_lowercase, k=length))
            for length in (9, *lengths[1:])
        )

    def name(self, hint: str) -> str:
        return self.choice(HINT_WORDS[hint].split())

    def some(self, probability: float, *builders) -> str:
        return "".join(
            builder()
            for builder in self.sample(builders, len(builders))
            if self.chance(probability)
        )

    def chance(self, probability: float) -> bool:
        return self.random() < probability
