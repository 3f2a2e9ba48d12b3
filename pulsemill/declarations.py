"""Input definitions shared by the jobs: feature types, the message layout and portal page extraction rules."""

from pulsemill.functions.html import Selector
from pulsemill.kinds import FeatureType
from pulsemill.operators.messages import MessageLayout
from pulsemill.operators.pages import SectionRule

DEFAULT_SEED = 1234

# The reaction in an impression's feedback that counts as a like.
LIKED = "Liked"

# Impression log features, in column order. The uo_ columns count a user's interactions with
# the owner of the displayed object.
FEED_FEATURES = {
    **dict.fromkeys(
        """
        object_type client_type resource_type membership_status user_gender user_status user_country
        owner_type platform uo_profile_view uo_send_message uo_internal_like uo_status_comment
        uo_forum_message uo_photo_comment uo_comment_like uo_movie_comment uo_album_comment
        """.split(),
        FeatureType.CATEGORICAL,
    ),
    **dict.fromkeys(
        """
        user_age num_companions uo_create_like age_ms ctr_gender ctr_high ctr_negative daily_recency
        feed_stats friend_comment_feeds friend_commenters friend_likes
        """.split(),
        FeatureType.QUANTITATIVE,
    ),
}

# Post features, in table and export column order. The binary flags encode the day of the week of
# publication and of observation.
POST_TARGET = "comments_next"
POST_FEATURES = {
    "page_likes": FeatureType.QUANTITATIVE,
    "page_checkins": FeatureType.QUANTITATIVE,
    "page_returns": FeatureType.QUANTITATIVE,
    "category": FeatureType.CATEGORICAL,
    "comm_base": FeatureType.QUANTITATIVE,
    "comm24": FeatureType.QUANTITATIVE,
    "comm48": FeatureType.QUANTITATIVE,
    "comm24_1": FeatureType.QUANTITATIVE,
    "diff2448": FeatureType.QUANTITATIVE,
    "base_time": FeatureType.CATEGORICAL,
    "post_length": FeatureType.QUANTITATIVE,
    "shares": FeatureType.QUANTITATIVE,
    "hrs": FeatureType.CATEGORICAL,
    **{
        f"{day}_{event}": FeatureType.BINARY
        for event in ("pub", "base")
        for day in "sun mon tue wed thu fri sat".split()
    },
    POST_TARGET: FeatureType.QUANTITATIVE,
}

# Feed message fields in serialization order, and their feature encoding for online learning.
MESSAGE_FIELDS = (
    "object_type",
    "client_type",
    "resource_type",
    "num_symbols",
    "num_likes",
    "num_dislikes",
    "ctr_negative",
    "num_photos",
)
MESSAGE_LAYOUT = MessageLayout(
    vocabularies={
        "client_type": ("WEB", "MOB", "API"),
        "object_type": ("Photo", "Post", "Video"),
        "resource_type": ("3", "6", "7", "8", "14"),
    },
    ranges={
        "num_dislikes": (0, 2_000_000),
        "ctr_negative": (0, 17),
        "num_likes": (-2_000, 8_000_000),
        "num_symbols": (0, 64_000),
        "num_photos": (0, 326),
    },
    label="num_photos",
)

# Extraction rules per portal section. If two cards in a crawl share a title, the later section takes precedence.
PORTAL_RULES = (
    SectionRule(
        section="partners",
        card=Selector("partner-title"),
        link_on_parent=True,
        description=(Selector("partner-about"),),
        external_link=Selector("partner-site"),
    ),
    SectionRule(
        section="offers",
        card=Selector("offer-item"),
        title_element=(Selector("offer-head"),),
        title_attributes=("title", "subtitle"),
        title_separator=" - ",
        link_element=(Selector("offer-link"),),
        description=(Selector("offer-about"),),
        title_leads_content=True,
    ),
    SectionRule(
        section="gifts",
        card=Selector(whole_class="gift-card tile"),
        title_separator=" - ",
        description=(Selector(whole_class="gift-about"),),
        title_leads_content=True,
    ),
    SectionRule(
        section="coupons",
        card=Selector("coupon-card"),
        title_separator=" - ",
        title_suffix=" points",
        description=(Selector("coupon-info"), Selector("rich-text")),
    ),
)
