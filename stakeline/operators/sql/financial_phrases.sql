-- Phrases in an owner's type that mark a financial owner.
SELECT unnest([
    'investment firm', 'private equity', 'holding company', 'bank or financial',
    'real estate investment', 'management services'
]) AS phrase
