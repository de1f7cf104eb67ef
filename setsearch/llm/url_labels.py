"""Seed training data for the URL filter, for use until labelled URLs from your own crawl are available."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from setsearch.llm.url_filter import ALLOW, BLOCK
from setsearch.sources.files import create_literal_df

# Synthetic sites in name/path format. The blocked categories are gambling, drug sales, adult content, advertising and
# tracking, link spam, fraud and piracy.
_SITES_BY_VERDICT = {
    BLOCK: """
        grand-casino/slots casino-royal/bonus livecasino/ online-poker/tables sports-bets/odds best-bets/today
        betting-tips/ win-jackpot/spin lucky-slots/play roulette-win/
        diet-pills/order pills-direct/ cheap-meds/buy discount-pharmacy/cart viagra-online/ steroids-cheap/shop
        adult-videos/watch adult-dating/join hot-adult/ xxx-cams/live porn-tube/videos sex-chat/ escort-girls/
        ads-server/banner popup-ads/ click-track/pixel track-visitor/collect adserver/click tracker-ads/
        link-farm/page content-farm/ spam-links/list bulk-spam/ buy-backlinks/order seo-spam/
        free-money/claim free-prize/winner payday-loans/apply get-rich-quick/ verify-account/login replica-cheap/
        warez-crack/keygen pirate-torrent/download
    """,
    ALLOW: """
        encyclopedia/wiki/river city-library/catalogue university/courses physics-journal/articles research-lab/
        daily-news/world morning-herald/politics weather/forecast science-weekly/ local-gazette/culture
        docs/guide/install developer/reference forum/thread/questions source-code/project manuals/
        kitchen-recipes/bread garden-notes/roses travel-diary/lisbon photography/gallery home-repair/
        history-museum/exhibits theatre/programme orchestra/concerts poetry-review/essays bookshelf/
        health-service/advice hospital/visiting town-council/minutes statistics-office/reports railway/timetable
        mathematics/lessons grammar-school/ astronomy-club/events birdwatching/species northern-hiking/
        zeitung/artikel bibliotheque/livres universidad/estudios anna-and-peter/ the-other-thing/about
    """,
}
_DOMAINS = ("example.com", "example.net", "example.org", "test")


def build_seed_labels(spark: SparkSession) -> DataFrame:
    """Return seed labels with ``url`` and ``verdict`` columns.

    Each site appears under several reserved domains, so the domain does not leak the label.
    """
    rows = []
    for verdict, sites in _SITES_BY_VERDICT.items():
        prefixes = cycle(("", "www.", "m.", "", "blog."))
        for name, _, path in (site.partition("/") for site in sites.split()):
            urls = (
                f"https://{next(prefixes)}{name}.{domain}/{path}" for domain in _DOMAINS
            )
            rows += [(url, verdict) for url in urls]
    return create_literal_df(spark, rows, "url string, verdict string")
