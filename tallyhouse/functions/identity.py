"""Normalise, mask and pseudonymise personally identifiable information (PII)."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import hmac_sha256

TAX_NUMBER_DIGITS = 11


def normalise_tax_number(tax_number_col: str) -> Column:
    """Strip non-digits from the tax number. Return null unless exactly eleven digits remain."""
    digits_only = F.regexp_replace(tax_number_col, "[^0-9]", "")
    return F.when(F.length(digits_only) == TAX_NUMBER_DIGITS, digits_only)


def mask_tax_number(tax_number_col: str) -> Column:
    """Mask all but the two check digits, using the standard tax number format."""
    return F.concat(
        F.lit("***.***.***-"), F.substring(normalise_tax_number(tax_number_col), -2, 2)
    )


def pseudonymise_tax_number(tax_number_col: str, secret: str) -> Column:
    """Return an HMAC-based join key, encoded as letters so it cannot be mistaken for a tax number."""
    return F.translate(
        hmac_sha256(normalise_tax_number(tax_number_col), secret), digits, "ghijklmnop"
    )


def normalise_email(email_col: str) -> Column:
    """Trim the address and lowercase its ASCII letters. Return null if it has no ``@``."""
    address = F.translate(F.trim(email_col), ascii_uppercase, ascii_lowercase)
    return F.when(F.col(email_col).contains("@"), address)
