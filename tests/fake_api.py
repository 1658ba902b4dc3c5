"""A made-up paginated API answered in process (no socket), for tests of the fetch loop.

Routes (all invented for the tests):
  /items?page=N        20 items, 5 per page, {"data": [...], "more": bool, "total": 4}
  /cursor?c=X          cursor chain a -> b -> c, {"data": [...], "next": "b" | null}
  /flaky?page=N        like /items, but page 2 answers 503 twice, with Retry-After: 0
  /gone?page=N         like /items, but page 3 answers 404
  /loop?c=X            a server that keeps answering next = "x" (a loop)
  /links/1             next links as paths; page 2 links to another origin
  /search?from=A&to=B&page=P   KEYS in a range, 5 per page; pages after the fourth answer 400; with "same", 30 times one key
  /parents?page=N      parents 1 to 4, two per page, the second one twice
  /parents/N/children?c=X      N - 1 children of parent N, two per page
  /bulk?keys=A,B       even keys of up to three asked for, the largest first and twice; more keys answer 400
  /tree/F              FOLDERS, each on one page
  /listed?page=N       pages of the JSON file given as transport argument; a null page answers 404
  /changes?since=T     records of the JSON file given as transport argument with "at" >= T
"""

from __future__ import annotations

import io
import json
from urllib.parse import parse_qsl, urlsplit

import requests
from requests.adapters import BaseAdapter
from requests.structures import CaseInsensitiveDict
from urllib3 import HTTPResponse


#: Uneven keys: one dense run, a few far away, one below zero.
KEYS = [-7, *range(100, 160), 5_000, 10**12, 10**12 + 1]


#: Folders with ways back to the top and to each other.
FOLDERS = {"top": [{"id": 1, "size": 5, "opens": "a"}, {"id": 2, "size": None, "opens": None}, {"opens": "top"}],
           "a": [{"id": 3, "size": 7, "opens": "b"}, {"opens": "b"}, {"opens": "top"}],
           "b": [{"id": 4, "size": 1}, {"opens": "a"}]}


class FakeApi(BaseAdapter):
    def __init__(self, *args):
        super().__init__()
        self.args = args
        self.calls: list[str] = []
        self.failures: dict = {}

    def close(self):
        pass

    def _reply(self, request, status, payload, headers=None):
        data = (payload if isinstance(payload, str) else json.dumps(payload)).encode("utf-8")
        hdrs = {"Content-Type": "application/json", **(headers or {})}
        resp = requests.Response()
        resp.status_code = status
        resp.headers = CaseInsensitiveDict(hdrs)
        resp.raw = HTTPResponse(body=io.BytesIO(data), headers=hdrs, status=status, preload_content=False)
        resp.url = request.url
        resp.request = request
        return resp

    def send(self, request, **kwargs):
        self.calls.append(request.url)
        parts = urlsplit(request.url)
        query = dict(parse_qsl(parts.query))
        path = parts.path
        if path in ("/items", "/flaky", "/gone"):
            page = int(query.get("page", "1"))
            if path == "/flaky" and page == 2 and self.failures.get(page, 0) < 2:
                self.failures[page] = self.failures.get(page, 0) + 1
                return self._reply(request, 503, {"error": "busy"}, {"Retry-After": "0"})
            if path == "/gone" and page == 3:
                return self._reply(request, 404, {"error": "gone"})
            if not 1 <= page <= 4:
                return self._reply(request, 404, {"error": "no page"})
            data = list(range((page - 1) * 5, page * 5))
            return self._reply(request, 200, {"data": data, "more": page < 4, "total": 4})
        if path == "/cursor":
            chain = {"": ("a", [1, 2]), "a": ("b", [3]), "b": (None, [4, 5])}
            nxt, data = chain[query.get("c", "")]
            return self._reply(request, 200, {"data": data, "next": nxt})
        if path == "/loop":
            return self._reply(request, 200, {"data": [1], "next": "x"})
        if path.startswith("/links/"):
            n = int(path.rsplit("/", 1)[1])
            nxt = {1: "/links/2", 2: "http://elsewhere.example/links/3"}.get(n)
            return self._reply(request, 200, {"data": [n], "next": nxt})
        if path == "/search":
            page = int(query["page"])
            if page > 4:
                return self._reply(request, 400, {"error": "result window exceeded"})
            low, high = int(query.get("from", KEYS[0])), int(query.get("to", KEYS[-1]))
            found = [key for key in ([5] * 30 if "same" in query else KEYS) if low <= key <= high]
            return self._reply(request, 200, {"data": [{"id": key} for key in found[page * 5 - 5:page * 5]], "total": len(found),
                                              "first_key": found[0] if found else None, "last_key": found[-1] if found else None})
        if path == "/parents":
            page = int(query["page"])
            return self._reply(request, 200, {"data": [{"id": n} for n in {1: [1, 2], 2: [2, 3, 4]}[page]], "more": page < 2})
        if path.startswith("/parents/"):
            parent, start = int(path.split("/")[2]), int(query.get("c") or 0)
            children = [{"child": parent * 10 + n} for n in range(1, parent)]
            return self._reply(request, 200, {"data": children[start:start + 2], "next": str(start + 2) if start + 2 < len(children) else None})
        if path == "/bulk":
            keys = [int(key) for key in query["keys"].split(",")]
            if len(keys) > 3:
                return self._reply(request, 400, {"error": "too many keys"})
            known = sorted((key for key in keys if key % 2 == 0), reverse=True)
            return self._reply(request, 200, {"data": [{"id": key, "name": f"n{key}"} for key in known[:1] + known]})
        if path.startswith("/tree/"):
            return self._reply(request, 200, {"data": FOLDERS[path.rsplit("/", 1)[1]], "next": None})
        if path == "/listed":
            with open(self.args[0], encoding="utf-8") as handle:
                pages, page = json.load(handle), int(query["page"])
            if pages[page - 1] is None:
                return self._reply(request, 404, {"error": "missing"})
            return self._reply(request, 200, {"data": pages[page - 1], "more": page < len(pages)})
        if path == "/changes":
            with open(self.args[0], encoding="utf-8") as handle:
                found = [record for record in json.load(handle) if record["at"] >= query.get("since", "")]
            return self._reply(request, 200, {"data": found})
        return self._reply(request, 404, {"error": "no route"})
