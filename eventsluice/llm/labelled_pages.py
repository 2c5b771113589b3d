"""A starter dataset of labelled pages, for users without their own training data.

The pages are synthetic. They arrange filler text in common layouts and five markup styles: semantic HTML5 elements;
``div`` elements with descriptive class names; misleading class names; plain markup, where only words, links and
neighbouring blocks distinguish the sections; and bare pages, whose paragraphs are direct children of the body.
"""

from random import Random

STYLES = "elements", "names", "misleading", "plain", "bare"

# The tag and candidate class names for each page section.
_PAGE_SECTIONS = {
    "header": ("header", "masthead header"),
    "menu": ("nav", "menu"),
    "notice": ("div", "cookie-notice alert"),
    "advert": ("div", "ad"),
    "article": ("article", "post-content"),
    "sidebar": ("aside", "sidebar related"),
    "comments": ("section", "comments discussion"),
    "form": ("form", "newsletter"),
    "footer": ("footer", "footer legal"),
}
# (thread, comment) template pairs. The comment template takes an author, the text and a reply link.
_THREAD_TEMPLATES = (
    *[("{}", "<div>{}<p>{}</p>{}</div>")] * 3,
    ("<ol>{}</ol>", "<li>{}<p>{}</p>{}</li>"),
    ("<table>{}</table>", "<tr><td>{}</td><td>{} {}</td></tr>"),
)
_PARAGRAPH_WORD_RANGES = *[(1, 6), (5, 30), (20, 90), (60, 200)] * 15, (200, 3000)


def generate_labelled_pages(
    count: int = 2000, seed: int = 0, styles: tuple[str, ...] = STYLES
) -> list[tuple[str, str]]:
    """Generate (HTML, main text) pairs. The main text has one line per block."""
    rng = Random(seed)
    return [
        _SyntheticPage(rng, styles[index % len(styles)]).render()
        for index in range(count)
    ]


class _SyntheticPage:
    def __init__(self, rng: Random, style: str):
        self._random = rng
        self._style = style
        self._lines = []
        self._is_marked = style in ("elements", "names")
        self._has_article = not self._is_marked or self._chance(0.9)

    def render(self) -> tuple[str, str]:
        if self._style == "plain" and self._chance(0.15):
            text = self._words(*self._random.choice(_PARAGRAPH_WORD_RANGES))
            return (
                self._pick(
                    "{}", "<p>{}", "<main>{}", "<body><div>{}</div></body>"
                ).format(text),
                text,
            )
        top = self._some(
            self._header, self._menu, self._notice, self._advert, self._sidebar
        ) * self._chance(0.8)
        article = self._article() if self._has_article else ""
        bottom = self._some(
            self._advert,
            self._sidebar,
            self._comments,
            self._form,
            self._notice,
            self._footer,
        )
        bottom *= self._chance(0.8)
        if self._style != "bare" and self._chance(0.3):
            tag = (
                self._pick("div", "main", "form")
                if self._style == "elements"
                else "div"
            )
            article = f"<{tag}>{article}{self._some(self._advert, self._comments, self._sidebar)}</{tag}>"
        layouts = ["{}{}{}"] * 3
        if self._style != "bare":
            layouts += [
                "<div>{}{}{}</div>",
                "<table><tr><td>{}</td><td>{}</td></tr></table>{}",
            ]
        return (
            f"<html><body>{self._pick(*layouts).format(top, article, bottom)}</body></html>",
            "\n".join(self._lines),
        )

    def _article(self) -> str:
        title_tag = self._pick("h1", "h1", "h1", "h2") if self._is_marked else "h1"
        header = self._main(title_tag, self._words(1, 12)) if self._chance(0.85) else ""
        if header and self._chance(0.3):
            header += self._paragraph()
        blocks = [
            self._paragraph() + self._insert()
            for _ in range(self._pick(1, 2, 3, 5, 8, 14))
        ]
        if self._style == "bare":
            return header + "".join(blocks)
        layouts = ["{}{}", "{}{}", "{}<div>{}</div>"]
        if self._is_marked:
            layouts += [
                "<div>{}</div><div><div>{}</div></div>",
                "<header>{}</header>{}",
                "{}<div><div>{}</div></div>",
            ]
        body = "".join(
            map(("<div>{}</div>" if self._chance(0.1) else "{}").format, blocks)
        )
        return self._part("article", self._pick(*layouts).format(header, body))

    def _insert(self) -> str:
        """Generate optional content or boilerplate to follow a paragraph in the article."""
        if not self._chance(0.35):
            return ""
        builders = [
            self._section,
            self._section,
            self._list,
            self._links,
            self._pointer,
        ]
        if self._is_marked:
            builders += [self._advert, self._sidebar, self._form, self._marked_line]
        if self._style != "bare":
            builders += [self._comments]
        return self._pick(*builders)()

    def _section(self) -> str:
        content = self._main(self._heading(), self._words(1, 8))
        content += "".join(
            self._paragraph() for _ in range(self._pick(1, 1, 3))
        ) + self._some(self._list)
        wrappers = "<section>{}</section>", '<section id="discussion">{}</section>'
        return self._pick("{}", *wrappers * (self._style != "bare")).format(content)

    def _list(self) -> str:
        wrapper, item_tag = self._pick(
            *[("<ul>{}</ul>", "li")] * 3, ("<table><tr>{}</tr></table>", "td")
        )
        return wrapper.format(
            "".join(
                self._main(item_tag, self._words(1, self._pick(4, 15, 120)))
                for _ in range(3)
            )
        )

    def _pointer(self) -> str:
        return (
            f'<div>{self._words(1, 2)} <a href="/other">{self._words(2, 12)}</a></div>'
        )

    def _marked_line(self) -> str:
        return f"<p {self._pick('hidden', 'class=ad', 'class=byline')}>{self._words(2, 60)}</p>"

    def _heading(self) -> str:
        return self._pick("h2", "h3", "h4")

    def _side_heading(self) -> str:
        return (
            "<{0}>{1}</{0}>".format(self._heading(), self._words(1, 3))
            if self._chance(0.7)
            else ""
        )

    def _paragraph(self) -> str:
        text = self._words(*self._random.choice(_PARAGRAPH_WORD_RANGES))
        tag = self._pick(
            *"p" * 8,
            "blockquote",
            "div" if self._style != "bare" and text.count(" ") > 8 else "p",
        )
        if self._chance(0.7):
            inline_ad = (
                f'<span class="ad">{self._words(1, 20)}</span>'
                if self._is_marked and self._chance(0.05)
                else ""
            )
            return self._main(tag, text, inline_ad)
        link_text = self._words(
            1, 25 if tag == "p" and self._chance(0.3) else min(len(text.split()), 6)
        )
        self._lines.append(f"{text} {link_text}")
        return f'<{tag}>{text} <a href="/more">{link_text}</a></{tag}>'

    def _main(self, tag: str, text: str, inline_ad: str = "") -> str:
        self._lines.append(text)
        return f"<{tag}>{text}{inline_ad}</{tag}>"

    def _header(self) -> str:
        site_name = (
            f"<h1>{self._words(1, 3)}</h1>"
            if self._is_marked and self._chance(0.3)
            else self._text(1, 8)
        )
        return self._part("header", site_name + self._some(self._links))

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _notice(self) -> str:
        return self._part("notice", self._text(4, 45) + self._some(self._links))

    def _advert(self) -> str:
        return self._part("advert", self._text(1, 30))

    def _sidebar(self) -> str:
        if self._chance(0.6):
            entries = self._links(8) + self._some(lambda: self._text(5, 50))
        else:
            teaser = self._pick(
                '<div><h3><a href="/other">{}</a></h3>{}</div>',
                '<a href="/other">{}</a>{}<hr>',
            )
            entries = "".join(
                teaser.format(self._words(2, 10), self._text(5, 30))
                for _ in range(self._pick(2, 3, 5))
            )
        return self._part("sidebar", self._side_heading() + entries)

    def _comments(self) -> str:
        author = self._pick(
            '<a href="/user">{}</a>', "<div>{}</div>", "{}", *[""] * self._is_marked
        )
        reply = self._pick("", '<a href="/reply">Reply</a>')
        thread, entry = self._pick(*_THREAD_TEMPLATES)
        count = self._random.randint(1, 7)
        entries = (
            entry.format(author.format(self._words(1, 4)), self._words(3, 70), reply)
            for _ in range(count)
        )
        comments = thread.format("".join(entries))
        if thread != "{}" and not self._is_marked and self._chance(0.5):
            return comments
        return self._part(
            "comments", self._side_heading() + comments, is_clear=not author
        )

    def _form(self) -> str:
        return self._part(
            "form", f"{self._text(4, 20)}<input><button>{self._words(1, 2)}</button>"
        )

    def _footer(self) -> str:
        return self._part("footer", self._some(self._links) + self._text(3, 35))

    def _part(self, section: str, content: str, is_clear: bool = False) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        class_name = (
            class_names.split()[0]
            if is_clear or not self._has_article
            else self._pick(*class_names.split())
        )
        if self._style == "misleading" and (section == "article" or self._chance(0.3)):
            class_name = (
                self._pick("widget", "post sidebar", "sidebar")
                if section == "article"
                else self._pick("content", class_name)
            )
            return f'<div class="{class_name}">{content}</div>'
        # Even pages with descriptive markup leave some boilerplate in plain divs.
        is_unnamed = (
            section in ("header", "notice", "advert")
            and not self._lines
            and self._chance(0.2)
        )
        if not self._is_marked or is_unnamed and self._has_article:
            return f"<div>{content}</div>"
        if self._style == "names":
            return f'<div class="{class_name}">{content}</div>'
        class_attribute = (
            f' class="{class_name}"'
            if tag in ("div", "section") or self._chance(0.5)
            else ""
        )
        return f"<{tag}{class_attribute}>{content}</{tag}>"

    def _some(self, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(0.6))

    def _links(self, max_words: int = 2) -> str:
        links = [
            f'<a href="/page">{self._words(1, max_words)}</a>'
            for _ in range(self._random.randint(2, 6))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.8)
            else f"<div>{' | '.join(links)}</div>"
        )

    def _text(self, min_words: int, max_words: int) -> str:
        link = f' <a href="/more">{self._words(1, 4)}</a>' if self._chance(0.3) else ""
        text = self._words(
            min_words,
            (
                max_words
                if self._chance(0.9)
                else (8 if self._is_marked else 2) * max_words
            ),
        )
        return self._pick("<p>{}</p>", "<div>{}</div>", " {} ").format(text + link)

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate filler text whose random first word uniquely identifies the block."""
        return f"w{self._random.getrandbits(40):x}" + " w" * (
            self._random.randint(min_words, max_words) - 1
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick(self, *choices):
        return self._random.choice(choices)
