import hashlib

from blotter.llm import secrets
from tests.llm.rows import frame, no_documents, odd_documents, prose


def key(k):
    """A credential made up for the test."""
    return hashlib.sha1(str(k).encode()).hexdigest()


def test_masks_secrets_and_nothing_else(spark):
    rows = [(k, f'{prose(k)} token = "{key(k)}" {prose(k + 1)}', None, "a") for k in range(40)]
    rows += [(100 + k, f"{prose(k)} averylongharmlessword{'abcdefgh'[k % 8:]} {prose(k + 1)}", None, "a") for k in range(40)]
    docs = frame(spark, [*rows, (None, f'password: "{key(99)}"', None, None)])
    got = secrets.redacted(docs)
    assert got.columns == docs.columns
    texts = {r.doc_id: r.text for r in got.collect()}
    assert len(texts) == 81 and texts[None] == 'password: "[secret]"'
    for k, text, *_ in rows:
        assert texts[k] == (text.replace(key(k), "[secret]") if k < 100 else text)


def test_masks_values_of_environment_variables(spark):
    # Made-up credentials in the forms of env files and shell lines.
    forms = ["export API_KEY={}", 'AWS_SECRET_ACCESS_KEY="{}"', "SERVICE_ACCOUNT_TOKEN={}", "{} is the commit"]
    rows = [(k, f"{prose(k)}\n{forms[k % 4].format(key(k))}\n{prose(k + 1)}") for k in range(80)]
    texts = {r.doc_id: r.text for r in secrets.redacted(frame(spark, rows)).collect()}
    assert texts == {k: text if k % 4 == 3 else text.replace(key(k), "[secret]") for k, text in rows}


def test_masks_short_and_dotted_values_of_credentials(spark):
    # Made-up credentials, and what stands in their place in code.
    secret = [('password = "{}" # Tr0ub', "Tr0ub4dor&3"), ("DB_PASSWORD={}", "hunter"), ('{{"pwd": "{}", "a": 1}}', 'x y\\"7'), ("api_key: '{}'", "a1"),
              ("Authorization: Bearer {}", f"{key(1)}.{key(2)}.{key(3)}"), ("LONG_SERVICE_ACCOUNT_TOKEN={}", "ab.12")]
    plain = ["password: string", "token = next(tokens1)", "max_tokens = 512", "Token::parse2", "password = $SECRET1", 'password = ""', "the token: a word"]
    rows = [(k, form.format(value) + f"\n{prose(k)} a1") for k, (form, value) in enumerate(secret)]
    rows += [(100 + k, text) for k, text in enumerate(plain)] + [(200 + k, f"{prose(k)} {key(k)}") for k in range(20)]
    texts = {r.doc_id: r.text for r in secrets.redacted(frame(spark, rows)).collect()}
    assert texts == {k: secret[k][0].format("[secret]") + f"\n{prose(k)} a1" if k < 100 else text for k, text in rows}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert sorted(map(str, secrets.redacted(docs).collect())) == sorted(map(str, docs.collect()))
    assert secrets.redacted(no_documents(spark)).count() == 0
