"""Generate labelled training pages from common web layouts, filled with synthetic text.

Labels can only be derived from crawled pages that use semantic markup. These pages also cover
non-semantic layouts: tables, and nested ``div`` elements with descriptive, opaque or no class names.
"""

import random

from purser.llm.page_features import ROLE_WORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "comments": "section",
}


def generate_labelled_page(seed: str) -> tuple[str, str]:
    """Generate a random page and return its HTML and main text."""
    generator = _LayoutGenerator(random.Random(seed))
    return generator.page(), "\n\n".join(generator.main_blocks)


class _LayoutGenerator:
    def __init__(self, rng: random.Random):
        self._rng = rng
        self._is_semantic = self._chance(0.5)
        self._is_table = not self._is_semantic and self._chance(0.2)
        self._is_brief = self._chance(0.12)
        self._naming = rng.choices(["telling", "meaningless", "none"], [6, 3, 1])[0]
        self._paragraph_tag = rng.choices(["p", "div", "br"], [16, 3, 1])[0]
        self._paragraph_words = rng.choice([8, 30, 60, 60, 120])
        self._title = self._words(2, 12)
        self.main_blocks = []

    def page(self) -> str:
        if self._chance(0.02):
            return self._menu() + self._some(0.4, self._menu)
        left = self._some(0.2, self._sidebar, self._menu, self._advert)
        middle = self._article() + self._some(
            0.35, self._sidebar, self._form, self._comments
        )
        right = self._some(0.4, self._sidebar, self._advert)
        top = self._some(0.55, self._notice, self._header, self._menu, self._advert)
        bottom = self._some(0.2, self._comments, self._notice) + self._some(
            0.85, self._footer
        )
        if self._is_table:
            if self._chance(0.5):
                top = self._prose(8, 1)
                left = self._links(2)
                bottom = self._prose(20, 1)
            rows = [[top], [left, middle, right], [bottom]]
            body = f"<table>{''.join('<tr><td>' + '<td>'.join(cells) for cells in rows)}</table>"
            if self._chance(0.4):
                body = f"{top}<table><tr><td>{'<td>'.join(rows[1])}</table>{bottom}"
        else:
            columns = self._maybe_wrap(left + self._maybe_wrap(middle, "main") + right)
            body = (
                middle
                if self._chance(0.04)
                else self._maybe_wrap(top + columns + bottom)
            )
        title = self._rng.choice(
            [self._title, f"{self._title} | {self._words(1, 2)}", "Page"]
        )
        return f"<html><head><title>{title}</title></head><body>{body}</body></html>"

    def _article(self) -> str:
        head = self._some(0.1, self._menu)
        if self._chance(0.75):
            headline = self._main(
                self._rng.choices(["h1", "h2"], [5, 1])[0], self._title
            )
            headline += self._some(0.2, self._sharing)
            head += self._box("header", headline) if self._chance(0.25) else headline
        if self._is_brief:
            sections = [self._paragraph()]
        else:
            sections = [
                self._section() for _ in range(self._rng.choice([1, 1, 1, 2, 4]))
            ]
        if self._chance(0.2):
            tag = "section" if self._is_semantic else "div"
            sections = [f"<{tag}>{section}</{tag}>" for section in sections]
        body = (
            self._box("content", "".join(sections))
            if self._chance(0.35)
            else "".join(sections)
        )
        tail = self._some(
            0.12, self._sharing, self._footer, self._sidebar, self._comments
        )
        if self._chance(0.6 if self._is_table else 0.05):
            return head + body
        return self._box(
            "content", head + body + tail, "main" if self._chance(0.25) else "article"
        )

    def _section(self) -> str:
        parts = [self._main("h2", self._words(1, 8))] if self._chance(0.3) else []
        for _ in range(self._rng.choice([1, 2, 3, 5, 9])):
            parts += [self._paragraph(), self._some(0.2, self._insert)]
            parts.append(
                self._some(0.025, self._advert, self._sidebar, self._form, self._notice)
            )
        return "".join(parts)

    def _paragraph(self) -> str:
        start, link, end = (
            self._words(1, limit) for limit in (self._paragraph_words, 5, 9)
        )
        has_link = self._chance(0.25)
        self.main_blocks.append(f"{start} {link} {end}" if has_link else start)
        html = f'{start} <a href="#">{link}</a> {end}' if has_link else start
        tag = self._paragraph_tag
        return f"{html}<br><br>" if tag == "br" else f"<{tag}>{html}</{tag}>"

    def _insert(self) -> str:
        tag = self._rng.choice(
            ["h3", "pre", "blockquote", "figure", "ul", "ol", "dl", "table"]
        )
        if tag in ("h3", "pre"):
            return self._main(tag, self._words(1, 10))
        if tag == "table":
            tags = ("th", "td", "td")
            rows = [
                [self._main(cell_tag, self._words(1, 3)) for _ in range(2)]
                for cell_tag in tags
            ]
            inner = "".join(f"<tr>{''.join(cells)}</tr>" for cells in rows)
        else:
            item_tag = {"blockquote": "p", "figure": "figcaption", "dl": "dd"}.get(
                tag, "li"
            )
            max_words = self._rng.choice([3, 25])
            items = range(self._rng.randint(1, 4))
            inner = "".join(
                self._main(item_tag, self._words(1, max_words)) for _ in items
            )
        return f"<{tag}>{inner}</{tag}>"

    def _menu(self) -> str:
        links = self._links(2)
        return (
            links
            if links.startswith("<ul>") and self._chance(0.3)
            else self._box("menu", links)
        )

    def _header(self) -> str:
        tag = self._rng.choice(["h1", "div", "p"])
        site_name = self._rng.choice([self._link(3), self._words(1, 3)])
        tagline = self._some(0.4, lambda: self._prose(12, 1), self._menu, self._form)
        return self._box("header", f"<{tag}>{site_name}</{tag}>{tagline}")

    def _footer(self) -> str:
        return self._box(
            "footer", self._some(0.5, lambda: self._links(3)) + self._prose(35, 2)
        )

    def _sidebar(self) -> str:
        teasers = "".join(
            f"<div><h4>{self._link(8)}</h4>{self._prose(25, 1)}</div>" for _ in "abc"
        )
        inner = self._rng.choice(
            [self._links(9), self._links(9), teasers, self._prose(70, 3)]
        )
        return self._box("sidebar", self._caption() + inner)

    def _notice(self) -> str:
        action = self._rng.choice(
            ["", self._link(2), f"<button>{self._words(1, 2)}</button>"]
        )
        return self._box("notice", self._prose(45, 1) + action)

    def _advert(self) -> str:
        ad_copy = self._prose(15, 1) + self._link(4)
        inner = self._rng.choice([self._prose(30, 1), ad_copy, self._link(9)])
        return self._box("advert", inner, self._rng.choice(["div", "div", "aside"]))

    def _form(self) -> str:
        inner = f"{self._caption()}{self._prose(20, 1)}<input><button>{self._words(1, 2)}</button>"
        return self._box(
            "form", inner if self._is_semantic else f"<form>{inner}</form>"
        )

    def _sharing(self) -> str:
        return self._box("sharing", self._words(0, 2) + self._links(2))

    def _comments(self) -> str:
        max_words = self._rng.choice([15, 50, 150])
        tag = self._rng.choice(["div", "article"])
        author_template = self._rng.choice(
            ["", "<b>{}</b> ", "<div>{}</div>", '<a href="#">{}</a> ']
        )
        comments = [
            author_template.format(self._words(1, 3)) + self._prose(max_words, 2)
            for _ in range(self._rng.choice([1, 2, 3, 5, 12]))
        ]
        blocks_html = "".join(
            self._box("comments", comment, tag) for comment in comments
        )
        list_html = f"<ol><li>{'<li>'.join(comments)}</ol>"
        inner = self._rng.choice(
            [blocks_html, blocks_html, list_html, self._prose(max_words, 15)]
        )
        return self._box(
            "comments", self._caption() + inner + self._some(0.3, self._form)
        )

    def _box(self, role: str, inner: str, semantic_tag: str | None = None) -> str:
        tag = (
            (semantic_tag or _SEMANTIC_TAGS.get(role, "div"))
            if self._is_semantic
            else "div"
        )
        css_class = self._rng.choice(ROLE_WORDS[role])
        if self._naming == "meaningless" or (
            self._naming == "telling" and self._chance(0.1)
        ):
            css_class = f"x{self._rng.randrange(1000)}"
        elif self._naming == "none" or (
            tag not in ("div", "section") and self._chance(0.6)
        ):
            return f"<{tag}>{inner}</{tag}>"
        elif self._chance(0.3):
            css_class = f"{self._rng.choice(['site', 'page', *ROLE_WORDS['content']])}-{css_class}"
        elif "<" not in inner and self._chance(0.3):
            tag = "p"
        return f'<{tag} class="{css_class}">{inner}</{tag}>'

    def _maybe_wrap(self, inner: str, semantic_tag: str = "div") -> str:
        if self._naming == "telling" and self._chance(0.1):
            return (
                f'<div class="has-{self._rng.choice(list(ROLE_WORDS))}">{inner}</div>'
            )
        return self._box("content", inner, semantic_tag) if self._chance(0.4) else inner

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _prose(self, max_words: int, max_paragraphs: int) -> str:
        if self._chance(0.4):
            return self._words(3, max_words)
        paragraphs = range(self._rng.randint(1, max_paragraphs))
        return "".join(f"<p>{self._words(3, max_words)}</p>" for _ in paragraphs)

    def _caption(self) -> str:
        tag = self._rng.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self._words(1, 3)}</{tag}>" if self._chance(0.6) else ""

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._rng.randint(2, 7))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="#">{self._words(1, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._rng.randint(min_words, max_words)
        return " ".join(
            self._rng.randbytes(self._rng.randint(1, 4)).hex() for _ in range(count)
        )

    def _some(self, probability: float, *builders) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
