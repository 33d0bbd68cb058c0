"""Extract the text, tags, images and table values from a rendered HTML report."""

from html.parser import HTMLParser


class PageParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.text = ""
        self.tags = set()
        self.images = []
        self.values = {}
        self._row = self._cell = None
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.tags.add(tag)
        if tag == "img":
            self.images.append(dict(attrs)["src"])
        elif tag == "tr":
            self._row = dict(attrs).get("id")
        elif tag == "td":
            self._cell, self.values[self._row] = self._row, ""

    def handle_endtag(self, tag):
        self._cell = None

    def handle_data(self, data):
        self.text += data
        if self._cell:
            self.values[self._cell] += data
