"""Synthetic labelled training pages for unlabelled crawls: articles surrounded by random boilerplate.

Pages vary in structure and in how informative their markup is, from semantic tags through descriptive class
names to bare `div` elements, so the model must learn from density and position as well as names.
The text is filler, since no feature depends on the words.
"""

import random

from forecourt.llm.pages.dom import CUES

_SEMANTIC_TAGS = {
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "side": "aside",
    "form": "form",
}
_NEUTRAL_NAMES = (
    "wrapper",
    "container",
    "row",
    "col",
    "inner",
    "page",
    "box",
    "layout",
    "block",
    "item",
)
# Class names that suggest either boilerplate or content, used on elements that wrap both.
_MISLEADING_NAMES = (
    "has-sidebar",
    "content-sidebar-wrap",
    "with-ads",
    "nav-closed",
    "site-content",
    "main",
)


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.semantic_rate, self.named_rate = self.random.choice(
            [(1, 1), (0.6, 0.8), (0, 1), (0, 0.6), (0, 0), (1, 0)]
        )
        self.main_blocks: list[str] = []

    def chance(self, rate: float) -> bool:
        return self.random.random() < rate

    def maybe(self, rate: float, *builders) -> list[str]:
        """Call each builder with probability `rate`, in random order, and return the results."""
        return [
            builder()
            for builder in self.random.sample(builders, len(builders))
            if self.chance(rate)
        ]

    def several(self, min_count: int, max_count: int, builder) -> str:
        return "".join(builder() for _ in range(self.size(min_count, max_count)))

    def size(self, low: int, high: int) -> int:
        return round(low * (high / low) ** self.random.random())

    def words(self, min_words: int, max_words: int) -> str:
        """Generate filler text with a unique first word, to avoid duplicate blocks."""
        count = self.size(min_words, max_words)
        marks = self.random.choices(
            ["", ",", "."], [12, count > 4, count > 4], k=count - 1
        )
        return " ".join(
            [
                f"w{self.random.getrandbits(24):x}",
                *("x" * self.size(2, 11) + mark for mark in marks),
            ]
        )

    def plain(self, inner: str, tag: str = "div") -> str:
        class_name = self.random.choice(
            ["", self.random.choice(_NEUTRAL_NAMES), f"c{self.random.randrange(99)}"]
        )
        return f'<{tag} class="{class_name}">{inner}</{tag}>'

    def box(self, kind: str, inner: str) -> str:
        """Wrap `inner` in an element whose tag or class may identify it as a region of type `kind`."""
        tag = (
            _SEMANTIC_TAGS.get(kind, "div")
            if self.chance(self.semantic_rate)
            else "div"
        )
        inner = self.plain(inner) if self.chance(0.15) else inner
        if self.chance(self.named_rate * (1 if tag == "div" else 0.4)):
            tag = "p" if "<" not in inner and self.chance(0.25) else tag
            return f'<{tag} class="{self.random.choice(CUES[kind].split())}">{inner}</{tag}>'
        return self.plain(inner, tag)

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def links(self, max_words: int = 3) -> str:
        if self.chance(0.3):
            return self.several(
                2, 9, lambda: self.link(max_words) + self.random.choice([" ", " | "])
            )
        return (
            f"<ul>{self.several(2, 9, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        )

    def remark(self, min_words: int, max_words: int) -> str:
        text = " ".join([self.words(min_words, max_words), *self.maybe(0.3, self.link)])
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def caption(self) -> str:
        return (
            "<h{0}>{1}</h{0}>".format(self.random.randint(2, 4), self.words(1, 4))
            if self.chance(0.6)
            else ""
        )

    def menu(self) -> str:
        return self.box("menu", self.links())

    def header(self) -> str:
        tag = self.random.choice(["div", "div", "h1", "p"])
        site_name = self.plain(
            self.link() if self.chance(0.6) else self.words(1, 3), tag
        )
        return self.box(
            "header",
            "".join(
                [site_name, *self.maybe(0.5, self.menu, lambda: self.remark(3, 20))]
            ),
        )

    def footer(self) -> str:
        copyright_text = self.random.choice(["&copy; ", ""]) + self.words(3, 30)
        parts = self.maybe(0.3, self.links, lambda: self.plain(self.remark(8, 70)))
        return self.box("footer", "".join([*parts, copyright_text]))

    def notice(self) -> str:
        return self.box(
            "notice", self.remark(8, 70) + "<button>OK</button>" * self.chance(0.5)
        )

    def advert(self) -> str:
        return self.box(
            "advert", self.remark(3, 50) if self.chance(0.7) else self.link(12)
        )

    def form(self) -> str:
        fields = self.several(1, 3, lambda: f"<label>{self.words(1, 4)}</label><input>")
        return self.plain(
            "".join([*self.maybe(0.5, lambda: self.remark(5, 30)), fields]), "form"
        )

    def related(self) -> str:
        return self.box("side", self.caption() + self.links(10))

    def sidebar(self) -> str:
        def build_teaser() -> str:
            return self.plain(f"<h3>{self.link(8)}</h3><p>{self.words(8, 50)}</p>", tag)

        tag = "article" if self.chance(0.3 * self.semantic_rate) else "div"
        text_builders = (
            lambda: self.remark(10, 90),
            lambda: self.several(2, 5, build_teaser),
        )
        parts = self.maybe(0.5, self.links, self.advert, *text_builders)
        return self.box("side", self.caption() + ("".join(parts) or self.links(8)))

    def comments(self) -> str:
        def build_comment() -> str:
            author = self.link(2) if link_author else f"<b>{self.words(1, 3)}</b>"
            body = self.several(1, 2, lambda: f"<p>{self.words(4, 120)}</p>")
            return f'<{tag} class="{class_name}">{author_template.format(author)}{body}</{tag}>'

        tag = self.random.choice(
            ["div", "div", "li", "article" if self.semantic_rate else "div"]
        )
        class_name = "comment" if self.chance(0.7 * self.named_rate) else "item"
        link_author = self.chance(0.5)
        author_template = self.random.choice(
            ["{}", "<div>{}</div>", "<p>{}</p>", "<h4>{}</h4>", ""]
        )
        return self.box(
            "comment",
            "".join(
                [
                    self.caption(),
                    self.several(1, 8, build_comment),
                    *self.maybe(0.3, self.form),
                ]
            ),
        )

    def main(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate an article block and record it as main text. Longer blocks may contain a link or emphasis."""
        text = self.words(min_words, max_words)
        self.main_blocks.append(text)
        words = text.split()
        if len(words) > 5 and self.chance(0.3):
            start = self.random.randrange(len(words) - 3)
            end = start + self.size(1, len(words) // 2)
            markup = self.random.choice(['<a href="/">{}</a>', "<em>{}</em>"])
            words[start:end] = [markup.format(" ".join(words[start:end]))]
        return (
            f"<{tag}>{' '.join(words)}</{tag}>" if tag else f"{' '.join(words)}<br><br>"
        )

    def insert(self) -> str:
        """Generate in-article boilerplate. It always has a cue or consists of links, as nothing else identifies it."""
        original_rate, self.named_rate = self.named_rate, 1 if self.named_rate else 0
        builders = [self.advert, self.notice, self.sidebar] * self.named_rate + [
            self.related,
            self.form,
        ]
        html = self.random.choice(builders)()
        self.named_rate = original_rate
        return html

    def passage(
        self, tag: str, extras_rate: float, noise_rate: float, wrapper: str = "{}"
    ) -> str:
        def build_row() -> str:
            return f"<tr>{self.several(2, 3, lambda: self.main('td', 1, 6))}</tr>"

        extras = [
            lambda: self.main(self.random.choice(["h2", "h3"]), 1, 10),
            lambda: self.main("h2", 1, 10),
            lambda: f"<ul>{self.several(2, 6, lambda: self.main('li', 1, 30))}</ul>",
            lambda: f"<blockquote>{self.main('p', 5, 60)}</blockquote>",
            lambda: self.main(self.random.choice(["pre", "blockquote"]), 3, 60),
            lambda: f"<figure><img>{self.main('figcaption', 2, 20)}</figure>",
            lambda: f"<table>{self.several(1, 4, build_row)}</table>",
        ]
        parts = [
            self.main(tag, self.random.choice([1, 15, 15]), 200),
            *self.maybe(extras_rate / len(extras), *extras),
        ]
        return "".join(
            [
                *map(wrapper.format, self.random.sample(parts, len(parts))),
                *self.maybe(noise_rate, self.insert),
            ]
        )

    def article(self) -> str:
        tag = self.random.choice(["p"] * 8 + ["div", ""])
        extras_rate = self.random.choice([0, 0.3, 0.9])
        noise_rate = self.random.choice([0, 0, 0.2])
        wrapper = self.random.choice(
            ["{}"] * 10 + [self.plain("{}"), self.plain(self.plain("{}"))]
        )
        section_template = self.random.choice(
            ["<section>{}</section>", "<div>{}</div>"]
        )

        def build_passages(max_count: int) -> str:
            return self.several(
                1,
                max_count,
                lambda: self.passage(tag, extras_rate, noise_rate, wrapper),
            )

        def build_section() -> str:
            return "".join(
                [
                    section_template.format(build_passages(5)),
                    *self.maybe(2 * noise_rate, self.insert),
                ]
            )

        body = (
            self.several(2, 4, build_section)
            if self.chance(0.15)
            else build_passages(14)
        )
        body = self.box("content", body) if self.chance(0.25) else body
        title = (
            self.main(self.random.choice(["h1"] * 7 + ["h2"]), 1, 16)
            if self.chance(0.88)
            else ""
        )
        title = self.box("header", title) if title and self.chance(0.15) else title
        outer_title, inner_title = (title, "") if self.chance(0.08) else ("", title)
        inner = "".join(
            [
                inner_title,
                body,
                *self.maybe(0.15 * (self.named_rate == 1), self.comments, self.footer),
            ]
        )
        is_semantic = self.chance(0.85 * self.semantic_rate)
        return outer_title + (
            f"<article>{inner}</article>" if is_semantic else self.box("content", inner)
        )

    def wrap(self, inner: str, rate: float) -> str:
        if self.chance(0.2 * rate):
            return f'<div class="{self.random.choice(_MISLEADING_NAMES)}">{inner}</div>'
        return (
            self.plain(inner, self.random.choice(["div"] * 12 + ["form"]))
            if self.chance(rate)
            else inner
        )

    def html(self) -> str:
        after_article = self.maybe(
            0.2, self.related, self.advert, self.form
        ) + self.maybe(0.4, self.comments)
        centre = "".join(
            [*self.maybe(0.15, self.menu, self.advert), self.article(), *after_article]
        )
        centre = (
            f"<main>{centre}</main>"
            if self.chance(0.4 * self.semantic_rate)
            else self.wrap(centre, 0.4)
        )
        columns = [
            *self.maybe(0.2, self.sidebar),
            centre,
            *self.maybe(0.4, self.sidebar),
        ]
        top = self.maybe(0.6, self.header, self.menu) + self.maybe(
            0.3, self.notice, self.advert
        )
        bottom = self.maybe(0.1, self.comments, self.advert) + self.maybe(
            0.9, self.footer
        )
        bottom += self.maybe(0.15, self.notice)
        page = "".join([*top, self.wrap("".join(columns), 0.4), *bottom])
        return self.wrap(page, 0.3)

    def table_layout(self) -> str:
        """Generate a legacy table-based page, with the article and boilerplate placed directly in cells."""
        title = self.main("h1", 1, 16) if self.chance(0.6) else ""
        article = title + self.several(1, 14, lambda: self.passage("p", 0.3, 0))
        rows = [
            self.maybe(0.5, self.links, self.link),
            [
                *self.maybe(0.7, self.links),
                article,
                *self.maybe(0.3, self.links, lambda: self.remark(3, 25)),
            ],
            self.maybe(
                0.8, lambda: self.random.choice(["&copy; ", ""]) + self.words(3, 20)
            ),
        ]
        return f"<table>{''.join('<tr><td>' + '<td>'.join(cells) for cells in rows)}</table>"


def generate_labelled_page(seed: int) -> tuple[str, str]:
    """Generate a page from `seed` and return its `html` and `main_text`. A few have no boilerplate or no article."""
    page = _PageGenerator(seed)
    if page.chance(0.04):
        html = page.several(
            1,
            4,
            lambda: page.passage(page.random.choice(["p", "p", "div", ""]), 0.3, 0),
        )
    elif page.chance(0.04):
        html = page.article()
    elif page.chance(0.04) and page.named_rate == 1:
        html = "".join(
            page.maybe(
                0.5,
                page.header,
                page.menu,
                page.advert,
                page.sidebar,
                page.comments,
                page.footer,
            )
        )
    elif page.chance(0.06):
        html = page.table_layout()
    else:
        html = page.html()
    return html, "\n".join(page.main_blocks)
