from shoplens.plans import narratives
from tests.support import data_dir

DOLLAR = ("revenue", "cat_median_revenue", "cat_high_revenue", "binned_aov", "cat_percentile_90_aov",
          "cat_percentile_10_aov")
PERCENT = ("binned_conv_rate", "cat_percentile_90_conv_rate", "cat_percentile_10_conv_rate")
PLAIN = ("domain", "category", "sessions", "top_cat_revenue_domain", "top_cat_sessions_domain",
         "cat_high_sessions", "cat_median_sessions")


def test_peer_prompts_quote_every_field(spark):
    base = data_dir("odd")
    feats = {(r.domain, r.category): r for r in narratives.prompt_features(spark, base).collect()}
    prompts = narratives.prompt_peer(spark, base).collect()
    assert prompts
    for p in prompts:
        f = feats[(p.domain, p.category)]
        text = p.prompt
        assert "September, 2023" in text and "100 words" in text and "bullet" in text and "\n" not in text
        for c in DOLLAR:
            assert f"${f[c] or ''}" in text, c
        for c in PERCENT:
            assert f"{f[c] or ''}%" in text, c
        for c in PLAIN:
            assert (f[c] or "") in text, c


def test_standalone_prompts_quote_own_figures_only(spark):
    base = data_dir("odd")
    feats = {r.domain: r for r in narratives.prompt_features(spark, base).where("route = 'standalone'").collect()}
    prompts = narratives.prompt_standalone(spark, base).collect()
    assert len(prompts) == len(feats)
    for p in prompts:
        f = feats[p.domain]
        assert p.category is None
        assert "category" not in p.prompt.replace(p.domain or "", "")
        assert f"${f.revenue}" in p.prompt and f"{f.binned_conv_rate}%" in p.prompt
        assert f"${f.binned_aov}" in p.prompt and f"{f.sessions}" in p.prompt
        assert "September, 2023" in p.prompt
