"""Words by which names of people and postal addresses are recognised in English, German, French and Spanish."""

from __future__ import annotations

# Common given names.
GIVEN_NAMES = frozenset("""
Adam Alan Alice Amanda Amy Andrea Andrew Angela Anna Anne Anthony Ashley Barbara Benjamin Betty Brian Carol Charles
Charlotte Christine Christopher Claire Daniel David Deborah Dennis Diana Donald Dorothy Edward Elizabeth Emily Emma Eric
Ethan Frank Gary George Hannah Helen Henry Isabella Jack Jacob James Jane Janet Jason Jeffrey Jennifer Jessica John
Jonathan Joseph Joshua Julia Karen Katherine Kenneth Kevin Kimberly Larry Laura Linda Lisa Liam Lucy Margaret Maria Mark
Mary Matthew Megan Melissa Michael Michelle Nancy Nicholas Nicole Noah Olivia Oliver Oscar Pamela Patricia Patrick Paul
Peter Rachel Rebecca Richard Robert Ronald Ruth Ryan Samantha Samuel Sandra Sarah Scott Sharon Simon Sophia Sophie Stephen
Steven Susan Thomas Timothy Victoria William
Andreas Franz Fritz Greta Hans Heike Heinrich Jens Jürgen Karl Klaus Lena Lukas Markus Monika Petra Sabine Stefan Ursula Wolfgang
Amélie Camille Chloé François Jacques Jean Léa Louis Luc Marie Mathieu Nathalie Pierre René Sylvie Thierry
Alejandro Antonio Carlos Carmen Diego Fernando Francisco Isabel Javier José Juan Lucía Luis Manuel Miguel Pablo Pedro Rosa Sofía
""".split())

# Words that follow a given name in the names of places and organisations.
NOT_SURNAMES = frozenset("""
Airport Association Avenue Award Bay Bridge Church City College Company County Day Falls Foundation Hall Hospital
Hotel House Inc Institute Island Lake Library Ltd Museum Park Place Prize River Road School Square Station Street Trust University
""".split())

ENGLISH_STREETS = "Street St Road Rd Avenue Ave Lane Ln Drive Boulevard Blvd Court Way Place Square Terrace Highway Close Crescent".split()
GERMAN_STREETS = "straße strasse str. weg platz allee gasse ring damm".split()
FRENCH_STREETS = "rue avenue boulevard place quai allée impasse chemin".split()
SPANISH_STREETS = "Calle Avenida Avda. Plaza Paseo Carrera Camino".split()
SHORTENED_STREETS = frozenset("St Rd Ave Ln Blvd str. Avda.".split())
