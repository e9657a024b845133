"""Word lists for detecting person and street names and for inferring gender."""

FEMALE, MALE = "female", "male"

# Common given names that are not ordinary words. Surrogates are sampled from these lists first.
GIVEN_NAMES = {
    (FEMALE, "latin"): (
        "alice ana angela anna barbara camille carmen catherine charlotte claire claudia elena "
        "elizabeth emily emma fatima greta hannah helen isabel jane jennifer jessica julia karen "
        "katharina laura linda lisa lucía margaret maria marie maría mary monika nathalie olivia "
        "patricia petra priya sabine sarah sofia sophie susan ursula"
    ).split(),
    (MALE, "latin"): (
        "ahmed alejandro andreas andrew antonio carlos charles christopher daniel david diego "
        "françois george hans henry jacques james javier john jorge joseph josé juan jürgen klaus "
        "louis luis lukas matthew michael miguel mohammed nicolas pablo paul pedro peter philippe "
        "pierre richard robert stefan steven thomas william wolfgang"
    ).split(),
    (
        FEMALE,
        "cyrillic",
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна".split(),
    (MALE, "cyrillic"): (
        "александр алексей андрей владимир дмитрий иван михаил павел сергей"
    ).split(),
    (FEMALE, "greek"): "βασιλική δήμητρα ελένη κατερίνα μαρία σοφία".split(),
    (MALE, "greek"): "γιάννης γιώργος δημήτρης κώστας νίκος πέτρος".split(),
}

# The most common Han family names, and characters that are common in given names of each gender.
HAN_FAMILY_NAMES = (
    "王李张張刘劉陈陳杨楊黄赵趙吴吳周徐孙孫朱胡郭何林罗郑梁谢宋唐韩冯邓曹彭"
)
HAN_GIVEN_NAMES = {
    FEMALE: "芳娜敏静丽艳娟霞燕玲婷萍莉梅",
    MALE: "伟强磊军勇杰涛明超刚辉鹏斌浩",
}

# Suffixes used to infer the gender of a given name that is not in the lists.
GIVEN_NAME_SUFFIXES = {
    FEMALE: (
        *"a cy ly ie ine elle ette een lyn а я α η".split(),
        *HAN_GIVEN_NAMES[FEMALE],
    ),
    MALE: (*"o us an in on er el ld rd rt н й р л м ς".split(), *HAN_GIVEN_NAMES[MALE]),
}

# The last letter of a synthetic given name, by gender and script.
LAST_LETTERS = {
    FEMALE: {"latin": "a", "cyrillic": "а", "greek": "α"},
    MALE: {"latin": "o", "cyrillic": "н", "greek": "ς"},
}

# Common family names that FAMILY_NAME_SUFFIXES does not match.
FAMILY_NAMES = frozenset(
    (
        "smith williams jones miller davis taylor moore müller schmidt schneider fischer weber "
        "dubois durand garcía garcia rossi silva santos wang li zhang liu chen yang huang kim lee "
        "nguyen tran sato suzuki singh kumar patel khan"
    ).split()
)
FAMILY_NAME_SUFFIXES = tuple(
    "son sen mann stein ez ski ska sky ov ova enko escu ić oğlu ов ова".split()
)

# A capitalized word after a title is a name. Titles are left unchanged to preserve gender.
TITLES = {
    **dict.fromkeys("Mrs Ms Miss Frau Madame Mme Señora Sra г-жа".split(), FEMALE),
    **dict.fromkeys("Mr Sir Herr Monsieur Señor Sr г-н".split(), MALE),
    **dict.fromkeys("Dr Prof".split()),
}
HAN_TITLES = {"女士": FEMALE, "小姐": FEMALE, "先生": MALE, "老师": None, "教授": None}

# A capitalized word after one of these phrases (matched case-insensitively) is also a name.
INTRODUCTION_PHRASES = (
    "my name is",
    "mein name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "меня зовут",
)
HAN_INTRODUCTION_PHRASES = ("我叫", "名叫", "名字是")

# A sequence of capitalized words is likely a name next to these context cues or in a list of names.
PERSON_LEFT_CONTEXT = (
    "dear, met, told, asked, thanked, married, contact, signed, name, author, according to, "
    "written by, wife, husband, son, daughter, mother, father, brother, sister, friend, colleague, "
    "patient, customer, liebe, lieber, cher, chère, estimado, estimada"
).split(", ")
PERSON_RIGHT_CONTEXT = (
    "said, says, told, asked, replied, wrote, met, married, died, lives, works, was born, "
    "was arrested, sagte, schrieb, wohnt, a dit, a écrit, habite, dijo, escribió, vive"
).split(", ")
CONJUNCTIONS = "and or und et y".split()

# Name particles, which are left unchanged.
PARTICLES = "van von der de la del da di bin al".split()

# Capitalized words that are never part of a name. A sequence followed by a word from the first
# list is a place or organization.
PLACE_AND_ORG_WORDS = (
    "Street Avenue Road Square City County River Island University College School Institute "
    "Hospital Museum Bank Company Corporation Group Foundation Council Court Department Ministry "
    "Party Times News Press License Inc Ltd"
).split()
NAME_STOPWORDS = (
    PLACE_AND_ORG_WORDS
    + (
        "The This That And But Or If When Then Yesterday Today In On At By For From To Of With Dear "
        "He She It We They You My Our "
        "Der Die Das Ein Eine Mein Meine Im Le La Les Un Une El Los Las Una"
    ).split()
)

# A sequence that starts with one of these is a place name, unless it has a title.
PLACE_PREFIXES = "new north south east west united san saint".split()

# Gendered family name suffixes, longest first. Surrogates preserve them.
GENDERED_SUFFIXES = "ская ский ова ева ина ska ski ová ов ев ин ος ου ης ας".split()

# Street types, grouped by position, and the particles that may link them to the street name.
TRAILING_STREET_TYPES = "street avenue road lane drive boulevard st ave rd blvd".split()
LEADING_STREET_TYPES = "rue avenue boulevard impasse calle avenida rua".split()
STREET_SUFFIXES = "straße strasse allee gasse".split()
STREET_PARTICLES = "de del des du da do la".split()
