"""Pseudonymise PII such as personal numbers, dates and addresses with format-preserving encryption.

A value is parsed into symbols, each with a radix: the digits of a card number, the octets of an IP address.
A keyed Feistel network permutes this mixed-radix domain, so distinct values never get the same
pseudonym, and equal values get the same one in every document without a lookup table.
"""

import hashlib
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from titlemill.functions.arrays import let
from titlemill.llm.columns import AliasedInput
from titlemill.operators.tuning import with_pushdown_barrier

FEISTEL_ROUNDS = 10

# Dates from 1900 to 2099 are permuted within that range, which spans 17 * 4297 days.
FIRST_YEAR, DAY_RADICES = 1900, (17, 4297)
# Cycle walking takes two steps per date on average. About one secret in a billion exceeds this limit and raises an error.
MAX_DATE_STEPS = 64
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_ACCENTED = "".join(filter(str.isalpha, map(chr, range(0xE0, 0xFF))))
_ADDRESS_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    _ACCENTED,
    _ACCENTED.upper(),
    "ßÿ",
)
_ADDRESS_CHARACTER = "[A-Za-z0-9À-ÖØ-öø-ÿ._%+-]"
_MONTH = f"(?:{'|'.join([*MONTHS, *(month[:3] for month in MONTHS)])})"
# Five or more four-digit groups, excluding any that starts a date or another word. A card number may start at any group.
_DIGIT_GROUP_RUN = (
    r"[0-9]{4}(?:[ -][0-9]{4}(?![A-Za-z0-9]|[./][0-9]|-[0-9]{1,3}(?![0-9]))){4,}+"
)
# Leading digits of the major card networks.
_CARD_NETWORK_PREFIX = "^(?:2[2-7]|[3-6])"


@dataclass(frozen=True)
class _Cipher:
    """Builds SQL expressions for a keyed permutation or its inverse."""

    key: str
    inverse: bool

    def symbols(self, symbols: str, radices: str, tweak: str) -> str:
        """Encrypt an array of integers, each less than its radix. Each ``tweak`` selects its own permutation.

        The two halves of the Feistel network are the even and the odd positions. In each round, one half is
        shifted by a keyed hash of the other.
        """
        rounds = (
            f"sequence({FEISTEL_ROUNDS - 1}, 0)"
            if self.inverse
            else f"sequence(0, {FEISTEL_ROUNDS - 1})"
        )
        other_half = (
            "CAST(filter(state, (symbol, i) -> i % 2 != turn % 2) AS array<string>)"
        )
        context = (
            f"concat_ws(':', '{self.key}', {tweak}, turn, size(state), {other_half})"
        )
        shift = "bigint(conv(left(sha2(concat(context, '/', i), 256), 15), 16, 10))"
        shifted = f"pmod(symbol {'-' if self.inverse else '+'} {shift}, radices[i])"
        step = let(
            "context",
            context,
            f"transform(state, (symbol, i) -> IF(i % 2 = turn % 2, {shifted}, symbol))",
        )
        return let(
            "radices",
            radices,
            f"aggregate({rounds}, CAST({symbols} AS array<bigint>), (state, turn) -> {step})",
        )

    def characters(
        self, text: str, tweak: str, alphabets: tuple[str, ...] = (string.digits,)
    ) -> str:
        """Encrypt a string, keeping each character within its alphabet. Other characters are unchanged."""
        when_clauses = " ".join(
            f"WHEN contains('{alphabet}', c) THEN '{alphabet}'"
            for alphabet in alphabets
        )
        symbols = "zip_with(chars, alphabets, (c, alphabet) -> instr(alphabet, c) - 1)"
        permuted = self.symbols(
            symbols, "transform(alphabets, alphabet -> length(alphabet))", tweak
        )
        output_chars = f"zip_with({permuted}, alphabets, (symbol, alphabet) -> substr(alphabet, int(symbol) + 1, 1))"
        joined = let(
            "alphabets",
            f"transform(chars, c -> CASE {when_clauses} ELSE c END)",
            f"array_join({output_chars}, '')",
        )
        return let("chars", _extract_fields(text, "."), joined)


def _extract_fields(text: str, pattern: str) -> str:
    return f"regexp_extract_all({text}, r'{pattern}', 0)"


def _replace_fields(text: str, pattern: str, values: str) -> str:
    """Build SQL that replaces the matches of ``pattern`` in ``text`` with ``values``, in order."""
    return f"array_join(zip_with(split({text}, r'{pattern}'), {values}, (gap, value) -> concat_ws('', gap, value)), '')"


def _preserve_format(char_pattern: str, is_valid: str, pseudonym: str) -> str:
    """Pseudonymise the value without separators (``compact``), then restore them, so all formats map consistently."""
    replaced = _replace_fields("found", char_pattern, _extract_fields(pseudonym, "."))
    return let(
        "compact",
        f"array_join({_extract_fields('found', char_pattern)}, '')",
        f"IF({is_valid}, {replaced}, NULL)",
    )


def _replace_first_valid(candidates: str, pseudonym: str) -> str:
    """Replace the first valid candidate substring of a match that may include adjacent text."""
    replacements = f"transform({candidates}, found -> overlay(whole PLACING {pseudonym} FROM instr(whole, found)))"
    return let("whole", "found", f"get(array_compact({replacements}), 0)")


def _luhn_check_digit(payload: str) -> str:
    doubled = "(d, i) -> IF(i % 2 = 0, 2 * int(d) - IF(int(d) > 4, 9, 0), int(d))"
    return f"pmod(-aggregate(transform({_extract_fields(f'reverse({payload})', '.')}, {doubled}), 0, (a, b) -> a + b), 10)"


def _is_valid_card(digits: str) -> str:
    payload = f"left({digits}, length({digits}) - 1)"
    return f"length({digits}) <= 19 AND {_luhn_check_digit(payload)} = int(right({digits}, 1))"


def _split_at_cards(digit_run: str) -> str:
    """Split a run of digit groups into card numbers and the text between them, in linear time.

    Each group that starts a valid card number is marked, and a regex then extracts the cards from left to right.
    If the run divides evenly into cards, a candidate spanning two of them is skipped when the second is valid.
    """
    is_valid_card = let(
        "digits", "translate(reading, ' -', '')", _is_valid_card("digits")
    )
    candidates = rf"regexp_extract_all({digit_run}, r'\b(?=([0-9].{{18}}))', 1)"
    valid = f"transform({candidates}, (reading, n) -> (n % 4 = 0 OR reading RLIKE '{_CARD_NETWORK_PREFIX}') AND {is_valid_card})"
    overlaps_next_card = (
        "size(valid) % 4 = 1 AND n % 4 > 0 AND get(valid, n - n % 4 + 4)"
    )
    group = f"IF(get(valid, n) AND NOT ({overlaps_next_card}), concat('!', four), four)"
    marked = let(
        "valid",
        valid,
        f"array_join(transform({_extract_fields(digit_run, '[0-9]+.?')}, (four, n) -> {group}), '')",
    )
    return f"transform({_extract_fields(marked, '![0-9]{4}(?:.!?[0-9]{4}){3}|[^!]+')}, piece -> replace(piece, '!'))"


def _pseudonymise_card(cipher: _Cipher) -> str:
    """Pseudonymise a card number, keeping the first digit (the network) and recomputing the Luhn check digit."""
    middle = cipher.characters(
        "substr(compact, 2, length(compact) - 2)", "concat('card', left(compact, 1))"
    )
    pseudonym = let(
        "body",
        f"concat(left(compact, 1), {middle})",
        f"concat(body, {_luhn_check_digit('body')})",
    )
    return _preserve_format("[0-9]", _is_valid_card("compact"), pseudonym)


def _pseudonymise_iban(cipher: _Cipher) -> str:
    """Pseudonymise the longest prefix of groups that is a valid IBAN, keeping the country and recomputing check digits."""

    def check_digits(account: str) -> str:
        characters = _extract_fields(f"concat({account}, left(compact, 2), '00')", ".")
        step = "(rest, c) -> (rest * IF(c <= '9', 10, 100) + int(conv(c, 36, 10))) % 97"
        return f"lpad(string(98 - aggregate({characters}, 0, {step})), 2, '0')"

    is_valid = f"length(compact) >= 15 AND {check_digits('substr(compact, 5)')} = substr(compact, 3, 2)"
    alphabets = (string.digits, string.ascii_uppercase)
    account = cipher.characters(
        "substr(compact, 5)", "concat('iban', left(compact, 2))", alphabets
    )
    pseudonym = let(
        "account",
        account,
        f"concat(left(compact, 2), {check_digits('account')}, account)",
    )
    candidates = "transform(sequence(size(split(found, ' ')), 1), n -> substring_index(found, ' ', n))"
    return _replace_first_valid(
        candidates, _preserve_format("[0-9A-Z]", is_valid, pseudonym)
    )


def _pseudonymise_phone(cipher: _Cipher) -> str:
    """Pseudonymise a phone number, keeping the digit after a plus sign (the world numbering zone)."""
    prefix_length = "IF(startswith(found, '+'), 1, 0)"
    number = cipher.characters(f"substr(compact, {prefix_length} + 1)", "'phone'")
    return _preserve_format(
        "[0-9]", "true", f"concat(left(compact, {prefix_length}), {number})"
    )


def _pseudonymise_ssn(cipher: _Cipher) -> str:
    """Pseudonymise an SSN within the issuable range: no field is zero, and the area is below 900 and not 666."""
    symbols = "array(n[0] - IF(n[0] > 666, 2, 1), n[1] - 1, n[2] - 1)"
    formatted = "format_string('%03d-%02d-%04d', p[0] + IF(p[0] >= 665, 2, 1), p[1] + 1, p[2] + 1)"
    pseudonym = let(
        "p", cipher.symbols(symbols, "array(898, 99, 9999)", "'ssn'"), formatted
    )
    is_valid = "array_min(n) > 0 AND n[0] < 900 AND n[0] != 666"
    return let(
        "n",
        "CAST(split(found, '-') AS array<int>)",
        f"IF({is_valid}, {pseudonym}, NULL)",
    )


def _pseudonymise_ip_address(cipher: _Cipher) -> str:
    """Pseudonymise an IPv4 address, keeping the number of digits in each octet."""
    min_value = "array(0, 10, 100)[length(octet) - 1]"
    radix = "array(10, 90, 156)[length(octet) - 1]"
    symbols = f"transform(octets, octet -> int(octet) - {min_value})"
    permuted = cipher.symbols(symbols, f"transform(octets, octet -> {radix})", "'ip'")
    pseudonym = f"array_join(zip_with({permuted}, octets, (symbol, octet) -> string(symbol + {min_value})), '.')"
    is_valid = (
        f"forall(octets, octet -> int(octet) >= {min_value} AND int(octet) <= 255)"
    )
    return let("octets", "split(found, '[.]')", f"IF({is_valid}, {pseudonym}, NULL)")


def _pseudonymise_date(cipher: _Cipher) -> str:
    """Pseudonymise a date consistently across formats. Dates with slashes are parsed month-first where possible.

    For the pseudonym to parse in the same field order, it must preserve whether the day of the month is above 12.
    The permutation is reapplied until that holds (cycle walking), which is itself a permutation.
    """
    field_pattern = "[0-9]+|[A-Za-z]+"
    field_order = """CASE
        WHEN found RLIKE '^[0-9]{4}' THEN 'ymd'
        WHEN found RLIKE '^(?:[A-Z]|(?:0?[0-9]|1[0-2])/)' THEN 'mdy'
        ELSE 'dmy'
    END"""
    year, month, day = (f"parts[instr(layout, '{letter}') - 1]" for letter in "ymd")
    month_names = ", ".join(f"'{name[:3]}'" for name in MONTHS)
    month = f"coalesce(try_cast({month} AS int), array_position(array({month_names}), left({month}, 3)))"
    epoch = f"DATE'{FIRST_YEAR}-01-01'"
    day_offset = (
        f"datediff(try_cast(concat_ws('-', {year}, {month}, {day}) AS date), {epoch})"
    )

    high, low = DAY_RADICES
    permuted = cipher.symbols(
        f"array(k DIV {low}, k % {low})", f"array({high}, {low})", "'date'"
    )
    step = let(
        "k", "coalesce(reached, n)", let("p", permuted, f"int(p[0] * {low} + p[1])")
    )
    same_day_range = (
        f"(day(date_add({epoch}, reached)) > 12) = (day(date_add({epoch}, n)) > 12)"
    )
    merge_fn = f"(reached, hop) -> IF({same_day_range}, reached, {step})"
    finish_fn = f"reached -> IF({same_day_range}, reached, raise_error('A date has no pseudonym. Choose another secret.'))"
    permuted_offset = (
        f"aggregate(sequence(1, {MAX_DATE_STEPS}), int(NULL), {merge_fn}, {finish_fn})"
    )
    is_padded = "NOT found RLIKE '[A-Z]' AND length(found) = 10"
    field_format = f"""CASE
        WHEN substr(layout, i + 1, 1) = 'y' THEN 'yyyy'
        WHEN substr(layout, i + 1, 1) = 'd' THEN IF({is_padded}, 'dd', 'd')
        WHEN part < 'A' THEN IF({is_padded}, 'MM', 'M')
        ELSE IF(length(part) = 3 AND part != 'May', 'MMM', 'MMMM')
    END"""
    formatted = _replace_fields(
        "found",
        field_pattern,
        f"transform(parts, (part, i) -> date_format(moved, {field_format}))",
    )
    pseudonym = let("moved", f"date_add({epoch}, {permuted_offset})", formatted)
    validated = let(
        "n", day_offset, f"IF(n >= 0 AND n < {high * low}, {pseudonym}, NULL)"
    )
    return let(
        "parts",
        _extract_fields("found", field_pattern),
        let("layout", field_order, validated),
    )


def _pseudonymise_email(cipher: _Cipher) -> str:
    """Pseudonymise an email address, keeping the domain, punctuation and case."""
    domain = "substring_index(found, '@', -1)"
    local_part = cipher.characters(
        "substring_index(found, '@', 1)",
        f"concat('@', lower({domain}))",
        _ADDRESS_ALPHABETS,
    )
    return f"concat({local_part}, '@', {domain})"


def _pseudonymise_access_key(cipher: _Cipher) -> str:
    """Pseudonymise a hexadecimal access key, keeping its case."""
    permuted = cipher.characters("lower(found)", "'key'", ("0123456789abcdef",))
    return let("digits", permuted, "IF(found = lower(found), digits, upper(digits))")


@dataclass(frozen=True)
class _PiiType:
    """A PII type: its regex, its lookarounds, and a SQL builder for its pseudonym, which is null for invalid values."""

    name: str
    shape: str
    pseudonym: Callable[[_Cipher], str]
    before: str = r"(?<![0-9]\.)"
    after: str = r"(?![A-Za-z0-9]|\.[0-9])"


PII_TYPES = (
    _PiiType(
        "email",
        rf"{_ADDRESS_CHARACTER}{{1,64}}+@(?:[A-Za-z0-9-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
        _pseudonymise_email,
        before="",
        after="",
    ),
    _PiiType(
        "iban",
        "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)",
        _pseudonymise_iban,
    ),
    _PiiType(
        "card",
        _DIGIT_GROUP_RUN
        + "|[2-6][0-9]{12,18}|[0-9]{4}(?:[ -]?[0-9]{4}){3}|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5}",
        _pseudonymise_card,
    ),
    _PiiType("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymise_ssn),
    _PiiType(
        "phone",
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}"
        r"|\+1(?:[ -]?[0-9]){10}|\+[2-9](?:[ -]?[0-9]){7,14}",
        _pseudonymise_phone,
    ),
    _PiiType("ip", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _pseudonymise_ip_address),
    _PiiType(
        "date",
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}"
        r"|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}"
        rf"|[0-9]{{1,2}} {_MONTH} [0-9]{{4}}|(?=[A-Z]){_MONTH} [0-9]{{1,2}}, [0-9]{{4}}",
        _pseudonymise_date,
        after=r"(?:(?=T[0-9])|(?![A-Za-z0-9]|\.[0-9]))",
    ),
    _PiiType(
        "access_key",
        "[0-9a-f]{32,64}|[0-9A-F]{32,64}",
        _pseudonymise_access_key,
        before=r"(?=[0-9a-fA-F]{32})(?<=(?i:key|password|secret|token)[\x22\x27]? ?[=:] ?[\x22\x27]?)",
    ),
)


def pseudonymise(
    docs: DataFrame, secret: str, *, text: str = "text", inverse: bool = False
) -> DataFrame:
    """Replace the valid values of all ``PII_TYPES`` in each text. Runs as a single projection, without a shuffle.

    Card numbers and IBANs must pass their checksums, and dates, IP addresses and social security numbers must
    be in range; their pseudonyms are valid too. Invalid matches are left unchanged. Adds
    ``n_pseudonyms`` and ``pseudonym_kinds``, in order of occurrence. With ``inverse``, the same secret
    restores the original values, unless a card or IBAN also passes its checksum with an adjacent group.
    The key derived from the secret appears in the query plan, so Spark's logs are as sensitive as the secret.

    Returns one row per input row, including duplicates. A null text stays null and has no pseudonyms. Texts are
    not truncated. Empty input gives an empty result. Other columns are passed through unless an added
    column has the same name.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret.")
    cipher = _Cipher(hashlib.sha256(secret.encode()).hexdigest(), inverse)
    pii_pattern = f"(?<![A-Za-z0-9])(?:{'|'.join(f'{pii.before}(?:{pii.shape}){pii.after}' for pii in PII_TYPES)})"
    when_clauses = " ".join(
        f"WHEN found RLIKE r'^(?:{pii.shape})$'"
        f" THEN named_struct('kind', '{pii.name}', 'found', found, 'pseudonym', {pii.pseudonym(cipher)})"
        for pii in PII_TYPES
    )
    aliased = AliasedInput(docs, text=text)
    candidates = _extract_fields("coalesce(text, '')", pii_pattern)
    segments = f"IF(candidate RLIKE r'^{_DIGIT_GROUP_RUN}$', {_split_at_cards('candidate')}, array(candidate))"
    unmatched = "named_struct('kind', NULL, 'found', found, 'pseudonym', NULL)"
    classified = (
        f"transform({segments}, found -> CASE {when_clauses} ELSE {unmatched} END)"
    )
    with_matches = with_pushdown_barrier(
        aliased.rows, f"transform({candidates}, candidate -> {classified}) AS matches"
    )
    rejoined = "array_join(transform(pieces, m -> coalesce(m.pseudonym, m.found)), '')"
    replaced = _replace_fields(
        "text", pii_pattern, f"transform(matches, pieces -> {rejoined})"
    )
    replaced_types = "filter(flatten(matches), m -> m.pseudonym IS NOT NULL).kind"
    return aliased.restore(
        with_matches,
        **{text: f"IF(size(matches) = 0, text, {replaced})"},
        n_pseudonyms=f"bigint(size({replaced_types}))",
        pseudonym_kinds=replaced_types,
    )
