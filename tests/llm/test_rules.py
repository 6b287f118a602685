import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fxledger.llm import rules

PROSE = "The committee met on Tuesday and agreed on the plan for the harbour. "


def statistics(text):
    """The five base numbers by their definitions."""
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def judged(spark, texts, **how):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = rows.select("doc_id", rules.judge(F.col("text"), **how).alias("j")).withColumn("lost", rules.loses_too_much(F.col("j")))
    return rows.orderBy("doc_id").collect()


def test_statistics_match_their_definitions(spark):
    draw = random.Random(0)
    texts = ["".join(draw.choices(["a", "b", "é", " ", " ", "\n", "\t", "#", "|", "\x85", "\xa0", "漢"], k=draw.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "\n\n", "a b c a b c", "a a a a", "x\nx\n x\nx", "w " * 100_000]
    got = judged(spark, texts)
    assert [tuple(r.j)[:5] for r in got] == [statistics(t) for t in texts]


@pytest.mark.parametrize(
    "line, fails",
    [
        (PROSE.strip(), False),
        ("Home | News | Sport | Contact", True),
        ("All rights reserved.", True),
        ("Please enable JavaScript to view this page.", True),
        ("BUY!!! NOW!!! ###CHEAP### $$$", True),
        ("Read more", True),
        ("Yes.", False),
        ("A heading of a few more words", False),
        (PROSE * 9 + "Its privacy policy is new. " + PROSE * 9, False),
        ("By using this site you accept our terms of use. See our privacy policy. " * 5, True),
        ("He said: \"No, not today\".", False),
    ],
)
def test_line_rules(line, fails):
    assert rules.line_fails(line, len(line.split())) is fails


def test_a_long_single_line_may_mention_boilerplate(spark):
    article = PROSE * 5 + "The terms of use of the harbour were discussed too. " + PROSE * 5
    (got,) = judged(spark, [article], with_text=True)
    assert not got.lost and got.j.cleaned == article.strip()


def test_documents_are_judged_by_what_they_lose(spark):
    clean, menu = PROSE * 3, "Home | News | Sport | Contact | About | Help"
    got = judged(spark, [f"{clean}\n{menu}", f"Yes.\n{menu}\n{menu}", clean, None], with_text=True)
    assert [r.lost for r in got] == [False, True, False, False]
    assert [r.j.cleaned for r in got] == [clean.strip(), "Yes.", clean.strip(), ""]


CLEAN = {
    "Hindi": "बच्चे सुबह बगीचे में खेलते हैं और शाम को घर लौटकर किताबें पढ़ते हैं",
    "Bengali": "ছেলেমেয়েরা সকালে বাগানে খেলে এবং সন্ধ্যায় বাড়ি ফিরে বই পড়ে",
    "Tamil": "குழந்தைகள் காலையில் தோட்டத்தில் விளையாடி மாலையில் வீடு திரும்புகிறார்கள்",
    "Thai": "เด็กๆเล่นในสวนตอนเช้าแล้วกลับบ้านไปอ่านหนังสือในตอนเย็น",
    "Arabic": "يلعب الأطفال في الحديقة صباحا ثم يعودون إلى البيت مساء",
    "Chinese": "孩子们早上在花园里玩耍，晚上回家读书，周末去看望祖父母",
}


@pytest.mark.parametrize("language", CLEAN)
def test_clean_lines_stay_in_every_script(language):
    line = CLEAN[language]
    assert not rules.line_fails(line, len(line.split()))
    garbled = "".join(c + "#~" for c in line)
    assert rules.line_fails(garbled, len(garbled.split()))


@pytest.mark.parametrize("line", ["Alle Rechte vorbehalten bei der Stadt.", "Tous droits réservés, la ville et ses amis.", "Todos los derechos reservados por la ciudad."])
def test_boilerplate_of_other_languages_fails(line):
    assert rules.line_fails(line, len(line.split()))


PHRASES = [
    "all rights reserved", "licenced under", "licensed under", "released under the", "terms of use", "terms of service", "privacy policy",
    "cookie policy", "cookie settings", "use cookies", "enable javascript", "lorem ipsum", "click here to", "sign up for our newsletter",
    "alle rechte vorbehalten", "datenschutzerklärung", "nutzungsbedingungen", "verwendet cookies", "newsletter abonnieren",
    "tous droits réservés", "politique de confidentialité", "conditions d'utilisation", "conditions d’utilisation", "utilise des cookies",
    "todos los derechos reservados", "política de privacidad", "términos de uso", "condiciones de uso", "utiliza cookies",
]


@pytest.mark.parametrize("phrase", PHRASES)
def test_phrases_are_found_in_any_case(phrase):
    odd = phrase.replace("s", "ſ").replace("k", "\N{KELVIN SIGN}")
    for written in (phrase, phrase.upper(), phrase.title(), odd, phrase.replace("i", "İ"), phrase.replace("i", "ı")):
        assert rules.line_fails(f"Here it says {written}, as before.", 9)
    assert not rules.line_fails(f"Here it says {phrase[1:]}, as before.", 9)


def test_lines_without_a_phrase_are_not_matched_against_the_patterns(monkeypatch):
    monkeypatch.setattr(rules, "_PHRASE", None)
    assert not rules.line_fails(PROSE.strip(), 13)
