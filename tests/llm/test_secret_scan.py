import pytest

from songlake.llm import secret_scan as S
from tests.llm.helpers import documents

# Made up for the tests; none of these is a real credential.
SECRET, OTHER = "f3ef4d6b2755a36d7d9c25bd72c4d5f67e061fda", "ghp_a8Kq20ZxLw93nMvT71bRyQe65sUd04HjCf2P"


@pytest.fixture(scope="module")
def model(spark):
    return S.train(S.example_findings(spark))


def test_forest_tells_findings_it_has_not_seen(spark, model):
    new = S.features(S.example_findings(spark, 9000).subtract(S.example_findings(spark, 6000)))
    right = model.transform(new).where("f_prediction = is_secret").count()
    assert right > 0.97 * new.count()


def test_secrets_are_replaced_and_everything_else_stays(spark, model):
    rows = [
        (1, f'set token = "{SECRET}" and go'), (2, f"see commit {SECRET} for it"), (3, None), (4, ""),
        (5, f"password: {OTHER}\npassword: {OTHER}{OTHER}"), (6, "the order 4929348385146306 was sent"), (6, "plain text"),
        (None, f'api_key="{SECRET}"'), (7, "long " * 30000 + f'secret = "{OTHER}" end'),
    ]
    docs = documents(spark, rows).withColumn("secrets", S.F.lit("own")).withColumn("row", S.F.lit(2))
    clean = S.redact(docs, model)
    assert clean.columns == docs.columns
    texts = [r.text for r in clean.collect()]
    want = [t and t.replace(OTHER + OTHER, "[SECRET]").replace(OTHER, "[SECRET]") for _, t in rows]
    want[0], want[7] = 'set token = "[SECRET]" and go', 'api_key="[SECRET]"'
    assert sorted(map(str, texts)) == sorted(map(str, want))
    assert S.scan(docs.limit(0), model).count() == 0


def test_context_of_each_candidate(spark):
    found = S.candidates(documents(spark, [(1, f"{SECRET} then {OTHER}")])).orderBy("place").collect()
    assert [(r.value, r.before, r.after) for r in found] == [(SECRET, "", " then "), (OTHER, " then ", "")]


def test_short_secrets_after_names_and_in_urls(spark, model):
    # Made-up passwords.
    rows = [
        ('password = "Tr0ub4dor&3" then Tr0ub4dor&3', "password = \"[SECRET]\" then [SECRET]"),
        ("open postgres://admin:hunter2!@db.local/songs now", "open postgres://admin:[SECRET]@db.local/songs now"),
        ("DB_PASSWORD=x9!kQ;User=bob", "DB_PASSWORD=[SECRET];User=bob"),
        ('the dog; "password": "dog", "pet": "dog"', 'the dog; "password": "[SECRET]", "pet": "dog"'),
        ("the secret garden has a token of love, and the password is required", None),
        ("password = get_password() or token: None", None),
    ]
    docs = documents(spark, [(i, text) for i, (text, _) in enumerate(rows)])
    found = {r.doc_id: r.text for r in S.redact(docs, model).collect()}
    assert found == {i: want or text for i, (text, want) in enumerate(rows)}
