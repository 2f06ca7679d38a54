"""Name lists used to detect person names in text and to generate surrogates."""

# Common given names by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma "
        "Fatima Hannah Isabel Jane Jennifer Julia Laura Linda Lucía Maria Marie Mary Monika "
        "Olivia Patricia Priya Sabine Sarah Sophie Susan"
    ).split(),
    ("latin", "male"): (
        "Ahmed Andreas Antonio Bob Carlos Charles Daniel David François Hans Henry Jacques James "
        "Javier John José Joseph Juan Jürgen Klaus Louis Manuel Michael Miguel Paul Peter Pierre "
        "Richard Robert Stefan Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics that mark the following capitalised word as a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Gendered Russian and Greek surname endings, which are preserved in surrogates.
GENDERED_ENDINGS = "ов ова ев ева ин ина ский ская ος ου ης ας".split()
