"""Common insults in English, German, Spanish and French, by kind.

Each kind is a separate sign of an abusive text. Some of the words also have a
harmless use, so no single one decides.
"""

INSULTS = {
    "name_calling": """
        idiot idiots moron morons imbecile imbeciles loser losers clown clowns fool fools jerk jerks creep creeps dumbass
        idioten trottel depp deppen dummkopf versager schwachkopf vollidiot spinner
        idiota idiotas imbécil imbéciles payaso payasos perdedor perdedores tonto tontos gilipollas
        idiote idiotes imbécile imbéciles crétin crétins abruti abrutis bouffon bouffons débile débiles
    """,
    "contempt": """
        stupid dumb pathetic worthless disgusting useless ugly trash garbage scum vermin filth
        dumm dumme erbärmlich wertlos widerlich ekelhaft hässlich abschaum ungeziefer dreck
        estúpido estúpida patético patética inútil asqueroso asquerosa basura escoria
        stupide stupides pathétique minable minables dégoûtant dégoûtante ordure ordures racaille vermine
    """,
    "obscenity": """
        fuck fucking fucked fucker motherfucker shit bullshit bitch bitches bastard bastards asshole assholes whore slut cunt
        scheiße scheiss arschloch arschlöcher hurensohn wichser fotze schlampe
        mierda puta putas puto cabrón cabrones joder zorra
        merde putain salope salopes connard connards connasse enculé
    """,
}
