"""Randomly generated, labelled training sentences for PII detection. No real PII is used.

Most are ordinary prose rendered from the templates in `pii_training/sentences.txt`: standalone
names, names identifiable only from context, addresses, and hard negatives for each with similar
capitalisation and numbers. The rest place an entity after one of its cue words among random words,
so the model also learns token shapes independently of language.
"""

import random
import re
import string
from collections.abc import Iterator
from functools import cache
from importlib import resources

from dawnpost.llm.pii_features import KEY_PREFIXES, ROLES, WORD_CLASSES
from dawnpost.llm.pii_patterns import Span

# Maps each entity placeholder in a sentence template to its kind and format template.
_ENTITY_TEMPLATES = {
    "spelled_email": ("spelled_email", "<user> <at> <word> <dot> <domain>"),
    "local_phone": ("local_phone", "%%%-%%%-%%%%|(%%%) %%%-%%%%|%%%.%%%.%%%%"),
    "any_phone": (
        "local_phone",
        "%%%[ |-]%%%[ |-]%%%%|%%%%% %%%%%%|%% %% %% %% %%|%%%%%%%%%%",
    ),
    "ipv6": ("ipv6", "<hex>:[|<hex>:|<hex>:<hex>:]:<hex>|" + ":".join(["<hex>"] * 8)),
    "id": ("id_number", "%%%-%%-%%%%|<CC>%% %%%% %%%% %%%% %%%% %%"),
    "any_id": ("id_number", "%%%%%%%%%|<CC>%%%%%%%%%%%%%%|%%%-%%-%%%%|<CC>%%%%%%%"),
    "date": ("birth_date", "<date>"),
    "address": (
        "address",
        "<house> <road>|<house> <road>, <locality>|<house> <Word> <road>",
    ),
    "person": (
        "name",
        "<Given> <surname>|" * 6 + "<Given> <middle> <surname>|<Word> <Family>",
    ),
    "stranger": ("name", "<Given> <surname>|<Word> <surname>|<Word> <Word>"),
    "forename": ("name", "<Given>"),
    "surname": ("name", "<surname>"),
    "key": ("secret", "<prefix><code><code>"),
    "secret": ("secret", "<digest>|<code>|<word>%|<word>%%%|<Word>%%|<Word>%%%%"),
    "plain_secret": ("secret", "<word>"),
}
_FIELD_TEMPLATES = {
    "surname": "<Family>|<Family>|<Word>|<Word>|<Word><ending>|[Mc|O'|<Family>-]<Word>|<Given>",
    "ending": "son|sen|man|mann|berg|ski|ova|ini|ley|ton|rez|ell|ard|ura",
    "middle": "<C>.|<C>.|<Given>|<Family>|van|von|de|da|van der|de la",
    "house": "<count>|<count>|<count>|<count><C>",
    "road": "[<Word>|<Word>|<Family>|<Noun>|<Given>|<Town>|%th] <Street>",
    "locality": "[<Town>|<Word>][ <postcode>|, <postcode>|, <CC> %%%%%]|<Town>",
    "postcode": "[<C>|<CC>][%|%%|%<C>] %<CC>|%%%%%",
    "place": "<Town>|<Word>|[New|North|South|East|West|Los|San|Costa|<Word>] <Word>|<Word> <Noun>",
    "organisation": (
        "<Word> <Noun>|<Noun> <Noun>|<Family> <Noun>|<Town> <Noun>|<Word> <Word>|<Word>"
    ),
    "product": "<Word> <Noun>|<Noun> <Noun>|<Word> <Word>|<CC> <Noun>",
    "plain": "report|order|letter|contract|plan|parcel|budget|photo|invoice|survey|key|book|form",
    "weekday": "Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday",
    "year": "19%%|20%%",
    "date": "%%/%%/%%%%|%%%%-%%-%%|%%.%%.%%%%|<day> <Month> %%%%|<Month> <day>, %%%%|%/%/%%%%",
    "user": "<word>|<word>.<word>|<word>%%|<word> <dot> <word>",
    "scope": "<hexword>::<hexword>|<word>::<word>|<Word>::<hexword>|std::<word>",
}
_NOISE_CONTEXT_TEMPLATES = (
    "{spelled_email}|{ipv6}|{address}|{person}|{key}|{id}|{local_phone}",
    "<phone>[ |: ][{local_phone}|{any_phone}]|<identity>[ |: | number ][{id}|{any_id}]",
    "<birth>[ | on |: ]{date}|<Title>[.|] [{stranger}|{surname}]|<secret>[=|: ]{key}",
    '<secret>[=|=|: | is | ]{secret}|<secret>[=|: | = ]"[{secret}|{plain_secret}]"',
    "<secret>[=|: | = ]'[{secret}|{plain_secret}]'|{key}",
)
_HARD_NEGATIVE_TEMPLATES = (
    "<Word> %.%|<word> %.%.%|<word> <count>|<CC>-<CC> %.%|<count>|%%%%|%%%%-%%%%|%,%%%|$%%.%%",
    "%%:%%|%%:%%:%%|<date>|on <date>|<digest>|<code>|%%%%%%|%%%%%%%%%|%%%%%%%%%%|(%%%%)|<CC>%%",
    "<count> <Word> <word>|<count> <Word> <Word>|%% %% %% %%|%%% %%% %%%|%%%% %%%% %%%% %%%%",
    '<word>=<digest>|<word> = "<word>"|<word>: <count>|<Word> <Word>|<word> at <word>|%%%-%%%',
    "<secret> <word>|<secret> is <word>|<name> <word>|name is <word>|<phone> <word>|<title> <word>",
    "<word> dot <word>|<birth> <word>|<identity> <word>|<word> <street>|<Month> %%%%|is|on|at",
    "<word>@<word>.<domain>|10.%.%%.%|+1 (%%%) 555-%%%%|<scope>|<Word> <Street>|<Given>|<Family>",
    "<Word> <Word> <Word>|<Word> <word> <Word> <Word>|<CC><CC> <CC><CC><CC>|<Word>, <Word> <Word>",
)
_SEPARATORS = (" ",) * 8 + (", ", ". ", ".\n", "\n", "!! ", "*** ", " | ", ": ", "; ")
_CHOICE_PATTERN = re.compile(r"\[([^][]*)\]")
_FIELD_PATTERN = re.compile(r"%|<(\w+)>")

KINDS = tuple(dict.fromkeys(kind for kind, _ in _ENTITY_TEMPLATES.values()))


def load_word_classes() -> dict[str, str]:
    """Map each word in the given name, family name, town and noun lists to its class."""
    return {
        word: word_class
        for word_class in WORD_CLASSES
        for word in _read_word_list(word_class)
    }


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield `count` synthetic texts, each with its labelled entity spans."""
    generator = _ExampleGenerator(seed)
    lines = _read_resource("sentences").replace(r"\n", "\r").split("\n")
    sentences = [
        line.replace("\r", "\n") for line in lines if line and not line.startswith("//")
    ]
    for _ in range(count):
        if generator.random() < 0.7:
            context_template = generator.choice(
                ["@", "@", "@", "<word>. @", "@[ |\n]<Word> <word>"]
            )
            yield generator.example(
                [context_template.replace("@", generator.choice(sentences))], [""]
            )
        else:
            fragments = [generator.fragment() for _ in range(generator.randint(2, 5))]
            yield generator.example(
                fragments, generator.choices(_SEPARATORS, k=len(fragments))
            )


def _read_resource(name: str) -> str:
    return (resources.files(__package__) / "pii_training" / f"{name}.txt").read_text(
        "utf-8"
    )


@cache
def _read_word_list(name: str) -> list[str]:
    return _read_resource(name).split()


class _ExampleGenerator(random.Random):
    def fragment(self) -> str:
        draw = self.random()
        if draw < 0.25:
            return f"[{self.choice(_NOISE_CONTEXT_TEMPLATES)}][| <word>| <word>|.|,]"
        return (
            self.choice(_HARD_NEGATIVE_TEMPLATES)
            if draw < 0.7
            else "<word>|<word>|<Word>|<CC>"
        )

    def example(
        self, templates: list[str], separators: list[str]
    ) -> tuple[str, list[Span]]:
        text, spans = "", []
        for template, separator in zip(templates, separators):
            for i, part in enumerate(re.split(r"\{(\w+)\}", self._chosen(template))):
                if i % 2:
                    kind, entity_template = _ENTITY_TEMPLATES[part]
                    entity = self._filled(entity_template)
                    spans.append(Span(kind, len(text), len(text + entity)))
                text += entity if i % 2 else self._filled(part)
            text += separator
        return text, spans

    def _chosen(self, template: str) -> str:
        """Resolve the template's alternatives at random, from innermost group to top level."""
        template, num_replaced = f"[{template}]", 1
        while num_replaced:
            template, num_replaced = _CHOICE_PATTERN.subn(
                lambda match: self.choice(match[1].split("|")), template
            )
        return template

    def _filled(self, template: str) -> str:
        return _FIELD_PATTERN.sub(
            lambda match: self._value(match[1]), self._chosen(template)
        )

    def _run(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def _value(self, name: str | None) -> str:
        match name:
            case None:
                return self.choice(string.digits)
            case "word":
                return self._run(string.ascii_lowercase, 2, 14)
            case "Word" | "Title" | "Street" | "Month":
                return self._value(name.lower()).capitalize()
            case "Given" | "Family" | "Town" | "Noun":
                return self.choice(_read_word_list(name.lower()))
            case "C" | "CC":
                return self._run(string.ascii_uppercase, len(name), len(name))
            case "count" | "day":
                return self._run("123456789", 1, 4 if name == "count" else 2)
            case "hex":
                return self._run(string.digits, 1, 1) + self._run(
                    "0123456789abcdef", 0, 3
                )
            case "hexword":
                return self._run("abcdef", 1, 4)
            case "digest":
                return self._run("0123456789abcdef", 12, 64)
            case "code":
                return self._run(string.ascii_letters + string.digits * 3, 8, 40)
            case "prefix":
                return self.choice(KEY_PREFIXES)
        return (
            self._filled(_FIELD_TEMPLATES[name])
            if name in _FIELD_TEMPLATES
            else self.choice(ROLES[name])
        )
