"""Synthetic labelled pages for training the content model when users have no labelled data yet.

Each page combines common site sections with placeholder text and uses one of three markup styles: semantic
elements, conventional class names, or random class names. The last style forces the model to learn from
structure alone.
"""

import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbflow.llm.dom_features import SECTION_KEYWORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "article": "article",
}


def starter_pages(spark: SparkSession, count: int = 800, seed: int = 0) -> DataFrame:
    """Return a DataFrame with ``count`` labelled pages in the ``html`` column."""
    return spark.createDataFrame(
        pa.table({"html": [compose_page(f"{seed}/{i}") for i in range(count)]})
    )


def compose_page(seed: str) -> str:
    """Generate one labelled HTML page from ``seed``."""
    return _PageBuilder(random.Random(seed)).page()


def _class(name: str) -> str:
    return f' class="{name}"' if name else ""


class _PageBuilder:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.manner = rng.choice(("semantic", "named", "anonymous"))

    def page(self) -> str:
        middle = [
            self.article() + self.maybe(0.45, self.comments),
            self.maybe(0.6, self.sidebar),
        ]
        self.chance.shuffle(middle)
        if self.manner != "semantic" and self.chance.random() < 0.2:
            middle = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in middle),
                "</tr></table>",
            ]
        top = (
            self.maybe(0.3, self.notice)
            + self.maybe(0.6, self.header)
            + self.maybe(0.7, self.menu)
        )
        bottom = (
            self.maybe(0.2, self.form)
            + self.maybe(0.85, self.footer)
            + self.maybe(0.15, self.notice)
        )
        wrapper_tag = "main" if self.manner == "semantic" else "div"
        body = self.wrapped(self.maybe(0.4, self.advert) + "".join(middle), wrapper_tag)
        if self.chance.random() < 0.06:
            return f'<html><body><div data-label="main">{self.many(1, 3, self.paragraph)}</div></body></html>'
        return f"<html><body>{self.wrapped(top + body + bottom)}</body></html>"

    def article(self) -> str:
        builders = [self.paragraph] * 14 + [
            self.subheading,
            self.subheading,
            self.listing,
            self.quotation,
            self.table,
        ]
        extra_builders = self.chance.choices(
            builders, k=self.chance.choice((0, 1, 3, 6, 12))
        )
        blocks = [builder() for builder in (self.paragraph, *extra_builders)]
        if self.chance.random() < 0.1:
            blocks = [f"<div>{self.prose(8, 70)}</div>" for _ in blocks]
        elif self.chance.random() < 0.08:
            blocks = [f"{self.prose(8, 70)}<br><br>" for _ in blocks]
        elif self.chance.random() < 0.12:
            tag = self.chance.choice(("section", "div"))
            blocks = [
                f"<{tag}>{self.subheading()}{self.many(1, 4, self.paragraph)}</{tag}>"
                for _ in blocks[:4]
            ]
        for boilerplate_builder in (
            self.advert,
            self.sidebar,
            self.form,
            self.menu,
            self.notice,
        ):
            blocks.insert(
                self.chance.randint(1, len(blocks)),
                self.maybe(0.12, boilerplate_builder),
            )
        level = self.chance.choice("1111112")
        title = self.maybe(0.9, lambda: f"<h{level}>{self.words(1, 12)}</h{level}>")
        if self.manner == "semantic" and self.chance.random() < 0.2:
            title = f"<header>{title}</header>"
        return self.part(
            "article",
            title + self.wrapped("".join(blocks)) + self.maybe(0.12, self.comments),
        )

    def paragraph(self) -> str:
        text = self.prose(*self.chance.choice(((1, 6), (6, 30), (20, 90), (20, 90))))
        return f"<p>{text}{self.maybe(0.2, lambda: f' {self.link(1, 4)} {self.prose(1, 20)}')}</p>"

    def subheading(self) -> str:
        level = self.chance.choice("2234")
        return f"<h{level}>{self.words(1, 8)}</h{level}>"

    def listing(self) -> str:
        tag = self.chance.choice(("ul", "ol"))
        return (
            f"<{tag}>{self.many(2, 5, lambda: f'<li>{self.prose(1, 18)}</li>')}</{tag}>"
        )

    def quotation(self) -> str:
        templates = (
            "<blockquote>{}</blockquote>",
            "<blockquote><p>{}</p></blockquote>",
            "<pre>{}</pre>",
        )
        return self.chance.choice(templates).format(self.prose(4, 40))

    def table(self) -> str:
        def build_row() -> str:
            return f"<tr>{self.many(2, 2, lambda: f'<td>{self.words(1, 4)}</td>')}</tr>"

        return f"<table>{self.many(2, 3, build_row)}</table>"

    def menu(self) -> str:
        return self.part("menu", self.links(1, 2))

    def header(self) -> str:
        tag = self.chance.choice(("h1", "div", "div", "p"))
        site_name = self.link(1, 3) if self.chance.random() < 0.6 else self.words(1, 3)
        return self.part(
            "header",
            f"<{tag}>{site_name}</{tag}>{self.maybe(0.5, self.blurb)}{self.maybe(0.4, self.menu)}",
        )

    def footer(self) -> str:
        legal_text = self.chance.choice(
            ("© 2020 {}", "{} All rights reserved.", "{}")
        ).format(self.prose(2, 25))
        return self.part(
            "footer", self.maybe(0.4, lambda: self.links(1, 2)) + self.loose(legal_text)
        )

    def sidebar(self) -> str:
        def build_teaser() -> str:
            return f"<div><h4>{self.link(3, 9)}</h4>{self.blurb()}</div>"

        builders = (
            lambda: self.links(2, 9),
            lambda: self.many(2, 4, build_teaser),
            lambda: self.many(1, 2, self.blurb),
        )
        return self.part(
            "sidebar", self.maybe(0.6, self.subheading) + self.chance.choice(builders)()
        )

    def notice(self) -> str:
        text = self.maybe(0.5, lambda: "We use cookies. ") + self.prose(6, 45)
        return self.part(
            "notice",
            self.loose(
                text + self.chance.choice(("", " <button>OK</button>", self.link(1, 3)))
            ),
        )

    def advert(self) -> str:
        ad_text = self.chance.choice(
            (
                self.link(3, 14),
                self.prose(3, 30),
                f"{self.prose(3, 20)} {self.link(1, 3)}",
            )
        )
        return self.part(
            "advert", self.loose(self.maybe(0.25, lambda: "Sponsored: ") + ad_text)
        )

    def form(self) -> str:
        fields = f"<label>{self.words(1, 4)}</label><input><button>Go</button>"
        return f'<form data-label="skip">{self.maybe(0.6, self.blurb)}{fields}</form>'

    def comments(self) -> str:
        tag = self.chance.choice(("div", "div", "li", "article"))
        author_tag = self.chance.choice(("div", "p", "h4", "span"))
        class_name = (
            self.nonsense()
            if self.manner == "anonymous"
            else self.chance.choice(("comment", "", self.nonsense()))
        )
        author_template = self.chance.choice(
            ("{}", '<a href="/u">{}</a>', "{} says:", "")
        )
        reply_link = self.maybe(0.3, lambda: '<a href="#">Reply</a>')

        def build_comment() -> str:
            content = f"<{author_tag}>{author_template.format(self.words(1, 3))}</{author_tag}><p>{self.prose(4, 70)}</p>{reply_link}"
            return f"<{tag}{_class(class_name)}>{content}</{tag}>"

        thread = self.many(1, self.chance.choice((2, 5, 15)), build_comment)
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        return self.part(
            "comments",
            self.maybe(0.6, self.subheading) + thread + self.maybe(0.3, self.form),
        )

    def part(self, name: str, content: str) -> str:
        """Wrap a page section in a labelled element, using the page's markup style."""
        tag = "section" if self.chance.random() < 0.12 else "div"
        class_name = self.chance.choice(SECTION_KEYWORDS[name].split())
        if self.manner == "semantic" and name in _SEMANTIC_TAGS:
            tag = _SEMANTIC_TAGS[name]
            class_name = self.chance.choice(("", "", class_name))
            tag = "main" if tag == "article" and self.chance.random() < 0.2 else tag
        elif self.manner == "anonymous" or self.chance.random() < 0.08:
            class_name = self.nonsense()
        elif (
            name in ("advert", "notice", "footer")
            and "<p" not in content
            and "<ul" not in content
        ):
            tag = self.chance.choice((tag, tag, "p"))
        return f'<{tag}{_class(class_name)} data-label="{"main" if name == "article" else "skip"}">{content}</{tag}>'

    def wrapped(self, content: str, tag: str = "div") -> str:
        class_name = (
            self.nonsense()
            if self.manner == "anonymous"
            else self.chance.choice(("wrap", "content", "main", "row"))
        )
        class_name += self.maybe(0.05, lambda: " has-sidebar")
        return (
            f'<{tag} class="{class_name}">{content}</{tag}>'
            if self.chance.random() < 0.4
            else content
        )

    def links(self, min_words: int, max_words: int) -> str:
        if self.chance.random() < 0.3:
            return self.many(2, 7, lambda: self.link(min_words, max_words) + " | ")
        return f"<ul>{self.many(1, 6, lambda: f'<li>{self.link(min_words, max_words)}</li>')}</ul>"

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.words(min_words, max_words)}</a>'

    def blurb(self) -> str:
        return f"<p>{self.prose(3, 40)}</p>"

    def loose(self, text: str) -> str:
        return self.chance.choice((text, f"<p>{text}</p>"))

    def prose(self, min_words: int, max_words: int) -> str:
        return (
            self.words(min_words, max_words)
            + self.maybe(0.02, lambda: " comments")
            + "."
        )

    def words(self, min_words: int, max_words: int) -> str:
        filler = (
            "lorem",
            "ipsum",
            "dolor",
            "sit",
            "amet",
            "et",
            "consectetur",
            "magna",
        )
        return " ".join(
            self.chance.choices(filler, k=self.chance.randint(min_words, max_words))
        )

    def nonsense(self) -> str:
        return f"x{self.chance.randrange(1000)}"

    def maybe(self, probability: float, builder: Callable[[], str]) -> str:
        return builder() if self.chance.random() < probability else ""

    def many(self, min_count: int, max_count: int, builder: Callable[[], str]) -> str:
        return "".join(
            builder() for _ in range(self.chance.randint(min_count, max_count))
        )
