"""Synthetic sentences with PII and hard negatives, for training a detector without labelled data."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.functions.values import typed_literal

# In a pattern, each placeholder is replaced with a random character from its alphabet.
ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": string.digits + "abcdef",
    "&": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
# Test numbers published by card networks. They pass the Luhn check but are not real accounts.
TEST_CARDS = (
    "4222222222222",
    "4111111111111111",
    "378282246310005",
    "5555555555554444",
    "4012.8888.8888.1881",
    "5105 1051 0510 5100",
    "6011-1111-1111-1117",
)

_PROSE_PREFIXES = (
    "",
    "~~~~~ ~~ ",
    "^~~ ~~~~~~~, ",
    "~~~~. ",
    "~~~~~~ ~~~~ ~~~ ",
    "~~~~\n",
)
_GENERIC_PREFIXES = (*_PROSE_PREFIXES, "~~~ #### ")
_REFERENCE_PREFIXES = (
    "order ",
    "Invoice no. ",
    "serial ",
    "tracking number ",
    "ref ",
    "SKU ",
    "ticket ",
    "part no ",
)
_SUFFIXES = ("", ".", ", ~~~ ~~~~", " ~~~~~ ~~", "\n^~~~~", " #### ~~~")

# Each template is (PII kind, prefixes, value patterns). The kind is None for hard negatives.
SENTENCE_TEMPLATES = (
    (
        "email",
        (*_PROSE_PREFIXES, "write to "),
        (
            "~~~~ at ~~~~~~ dot com",
            "~~~.~~~~[at]~~~~~[dot]org",
            "~~~~~ (at) ~~~~.de",
            "~~~~## [at] ~~~~~~.net",
        ),
    ),
    (
        None,
        _PROSE_PREFIXES,
        ("look at the dot ~~~~~", "~~~~~ at one dot ~~~~~~", "~~~~ at ~~~ dot ~~~~"),
    ),
    (
        "ip",
        (*_PROSE_PREFIXES, "client "),
        (
            "2001:db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
            "2001:db8::%%%%:%%%",
            "fe80::%%%%:%%%:%%%%:%%",
            "2001:db8::#",
        ),
    ),
    (
        None,
        (*_PROSE_PREFIXES, "at ", "time "),
        ("##:##:##", "#:##:##", "##:##:##:##", "#:#:#"),
    ),
    ("card", (*_GENERIC_PREFIXES, "card ", "Visa: "), TEST_CARDS),
    (
        "card",
        ("credit card ", "card number: "),
        ("4###############", "5### #### #### ####"),
    ),
    (
        None,
        (*_GENERIC_PREFIXES, *_REFERENCE_PREFIXES, "ISBN ", "timestamp "),
        (
            "978##########",
            "16###########",
            "################",
            "####-####-####-####",
            "#### #### #### ####",
        ),
    ),
    (
        "phone",
        (*_GENERIC_PREFIXES, "call ", "Phone: "),
        (
            "(###) 555-####",
            "###-555-####",
            "###.555.####",
            "+1 (###) 555-####",
            "+44 20 7946 ####",
        ),
    ),
    (
        "phone",
        ("call ", "Tel. ", "phone: ", "mobile ", "fax ", "reach me on "),
        (
            "###555####",
            "020 7946 ####",
            "0### #######",
            "### 555 ####",
            "07700 900###",
        ),
    ),
    (
        None,
        _REFERENCE_PREFIXES,
        (
            "###-###-####",
            "##########",
            "###-##-####",
            "#########",
            "^^################",
        ),
    ),
    (
        None,
        (*_GENERIC_PREFIXES, "total ", "population ", "$"),
        (
            "########",
            "#########",
            "##########",
            "## ### ###",
            "###.###.###",
            "### ### ###",
            "19## 20## 20##",
        ),
    ),
    ("national_id", (*_PROSE_PREFIXES, "SSN "), ("9##-##-####",)),
    (
        "national_id",
        ("SSN: ", "social security number ", "tax id "),
        ("9########", "9## ## ####"),
    ),
    (
        "account",
        (*_PROSE_PREFIXES, "IBAN ", "bank account: "),
        (
            "DE## #### #### #### #### ##",
            "GB## ^^^^ #### #### #### ##",
            "FR#########################",
            "DE####################",
        ),
    ),
    (
        "secret",
        (
            "password=",
            "Password: ",
            "pwd = '",
            'token = "',
            "api_key=",
            "secret: ",
            "SECRET_KEY=",
        ),
        (
            "********",
            "~~~~~~##",
            "~~~~~~~~~",
            "%%%%%%%%%%%%%%%%",
            "%" * 32,
            "%" * 40,
            "*" * 28,
        ),
    ),
    ("secret", ("Bearer ", "the access token is "), ("#" + "*" * 31, "#" + "%" * 39)),
    (
        "secret",
        _GENERIC_PREFIXES,
        (
            "AKIA" + "&" * 16,
            "ghp_" + "*" * 36,
            "sk_live_" + "*" * 24,
            "xoxb-" + "*" * 24,
        ),
    ),
    (
        None,
        ("Note: ", "name=", 'class="', "~~~~~: ", "~~~~~~ = ", "mode='", "Version: "),
        (
            "~~~~~~~~",
            "^~~~~~~~~",
            "~~~~~-~~~~",
            "~~~~_~~~~~#",
            "######",
            "#.##.##",
            "~~~~~~~~~~~~~,",
        ),
    ),
    (
        None,
        (*_PROSE_PREFIXES, "commit ", "sha256: ", "checksum=", "file "),
        (
            "%" * 32,
            "%" * 40,
            "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
            "~~~~~~_~~~~~~~_20##_~~~~",
        ),
    ),
)


def generate_labelled_examples(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate `count` sentences with the `text` and `spans` columns that `fit_detector` expects."""

    def random_choice(choices: Column, salt: str) -> Column:
        return F.get(
            choices, F.pmod(F.hash("id", F.lit(seed), F.lit(salt)), F.size(choices))
        )

    def fill_placeholders(column_name: str) -> Column:
        def sample_char(symbol: Column, position: Column) -> Column:
            alphabet = F.nvl(
                F.try_element_at(
                    typed_literal(ALPHABETS, "map<string, string>"), symbol
                ),
                symbol,
            )
            char_index = F.pmod(
                F.hash("id", F.lit(seed), F.lit(column_name), position),
                F.length(alphabet),
            )
            return F.substr(alphabet, char_index + 1, F.lit(1))

        symbols = F.regexp_extract_all(column_name, F.lit("(?s)."), 0)
        return F.array_join(F.transform(symbols, sample_char), "").alias(column_name)

    templates = [
        {"kind": kind, "leads": prefixes, "shapes": patterns}
        for kind, prefixes, patterns in SENTENCE_TEMPLATES
    ]
    templates_type = (
        "array<struct<kind: string, leads: array<string>, shapes: array<string>>>"
    )
    template = random_choice(typed_literal(templates, templates_type), "sentence")
    patterns_df = spark.range(count).select(
        "id",
        template["kind"].alias("kind"),
        random_choice(template["leads"], "lead").alias("lead"),
        random_choice(template["shapes"], "value").alias("value"),
        random_choice(typed_literal(list(_SUFFIXES), "array<string>"), "ending").alias(
            "ending"
        ),
    )
    span_sql = "named_struct('kind', kind, 'start', length(lead), 'end', length(lead || value))"
    return patterns_df.select(
        "kind", *map(fill_placeholders, ["lead", "value", "ending"])
    ).selectExpr(
        "lead || value || ending AS text",
        f"filter(array({span_sql}), span -> span.kind IS NOT NULL) AS spans",
    )
