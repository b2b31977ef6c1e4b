"""Default sentiment lexicon, used when the caller does not provide one."""

# General English opinion words by weight, from -100 to 100.
OPINION_WORDS = {
    90: """amazing awesome brilliant excellent exceptional fabulous fantastic flawless gorgeous
        immaculate incredible outstanding perfect spotless stunning superb wonderful""",
    70: """beautiful best charming delightful delicious enjoyed great impressive love loved lovely
        perfectly recommend recommended splendid terrific""",
    50: """attentive clean comfortable comfy convenient cosy cozy friendly generous glad good
        gracious happy helpful liked nice peaceful pleasant pleased relaxing responsive spacious
        stylish thoughtful welcoming""",
    30: """accurate affordable bargain better bright calm easy fast fresh handy modern neat polite
        prompt quick quiet reasonable reliable safe smooth thanks tidy warm worth""",
    -30: """cold complaint confusing dark dated difficult issue issues lacking late loud missing
        pricey problem problems shabby slow tiny tired unclear weak worn""",
    -50: """annoying cramped damp dusty expensive ignored leaking lumpy mediocre mess messy musty
        noise noisy sadly smelled stained sticky unfortunately unhappy unpleasant unreliable
        wrong""",
    -70: """avoid bad broken dirty disappointed disappointing misleading mold moldy mould mouldy
        overpriced poor poorly rude smelly uncomfortable unfriendly unhelpful unresponsive unsafe
        useless worse""",
    -90: """appalling awful dangerous disaster disgusting dreadful filthy hate hated horrible nasty
        nightmare scam terrible unacceptable worst""",
}
