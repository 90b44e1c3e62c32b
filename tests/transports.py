"""Transport doubles for the history service, importable by Python workers."""


class EchoTransport:
    """Answers each slice with one reading at the slice start and one at its
    end (which belongs to the next slice); the first call answers 429."""

    def __init__(self):
        self.calls = 0

    def login(self):
        return "token"

    def fetch(self, token, request):
        self.calls += 1
        if self.calls == 1:
            return 429, "slow down"
        import json

        return 200, json.dumps([
            {"valorConv": 1.0, "data": request["from"]},
            {"valorConv": 2.0, "data": request["to"]},
        ])


def make_echo():
    return EchoTransport()


class ChangingTransport:
    """Never answers twice alike."""

    def login(self):
        return "token"

    def fetch(self, token, request):
        import uuid

        return 200, uuid.uuid4().hex
