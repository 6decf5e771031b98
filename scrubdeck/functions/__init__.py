"""Column -> Column functions: label normalisers and the rewrite-rule chain."""

from .normalize import normalize_brand_label, normalize_model_key
from .rules import RewriteRule, apply_rules

__all__ = ["normalize_brand_label", "normalize_model_key", "RewriteRule", "apply_rules"]
